"""Split an HTML page into visible text blocks, each with flags derived from its markup."""

import html
import re
import zlib
from collections import Counter
from collections.abc import Collection
from functools import reduce
from operator import or_
from typing import NamedTuple

FURNITURE, ARTICLE, MAIN, HEADLINE, LINKS, _HIDDEN, _BYLINE = (
    1 << bit for bit in range(7)
)

# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_WRAPPER_TAGS = frozenset("div form section table".split())
_RAW_TAGS = "iframe|noframes|noscript|script|style|textarea|title"
_IMPLIED_END_TAGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr"}}
_IMPLIED_END_TAGS |= {
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "p": _BLOCK_TAGS - {"br"},
}

# Class, id and role keywords that indicate boilerplate, and names of main content containers.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
_MAIN_NAME = re.compile(
    r"(?:(?:article|entry|main|post|story)[-_]*)?(?:body|content|text)?"
)
_STATE_WORDS = frozenset("has no with without tag category".split())

# Every branch can match to the end of the page, so malformed markup is scanned only once.
_TOKEN = re.compile(
    r"([^<]+)"
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<({_RAW_TAGS})(?=[\s/>])(?:[^<>]*/>|.*?(?:</\2(?=[\s/>])[^>]*>?|\Z))"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<[!?/][^>]*>?"
    r"|(<)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|hidden|style", re.IGNORECASE)
_FIRST_CLASS = re.compile(r"""class\s*=\s*["']?([^\s"'-]+)""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A block of visible text.

    Attributes:
        shared_depth: Number of ancestor elements shared with the previous block.
        slot: Hash of the enclosing block elements' tags and classes; identifies a layout position.
    """

    text: str
    flags: int
    shared_depth: int
    slot: int


def extract_blocks(page: str) -> list[Block]:
    """Return the non-empty blocks in page order, with entities decoded and whitespace collapsed.

    A form or an element with a boilerplate name is treated as a page wrapper, not as boilerplate,
    if it contains the headline and most of the text.
    """
    tokens = _TOKEN.findall(page)
    parser = _BlockParser(tokens)
    total_chars = parser.characters
    wrapper_indices = {
        index for index, size in parser.around_headline if size >= 0.7 * total_chars
    }
    return (
        _BlockParser(tokens, wrapper_indices).blocks
        if wrapper_indices
        else parser.blocks
    )


def _element_flags(tag: str, attributes: str, parent_flags: int) -> int:
    flags = {"article": ARTICLE, "main": MAIN, "h1": HEADLINE}.get(tag, 0)
    if tag == "a" and "href" in attributes.lower():
        flags |= LINKS
    if tag in _HIDDEN_TAGS:
        flags |= _HIDDEN
    hints = {tag} & _BOILERPLATE_TAGS
    if tag not in ("html", "body") and _RELEVANT_ATTRIBUTE.search(attributes):
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        if "hidden" in values or "display:none" in values.get("style", "").replace(
            " ", ""
        ):
            flags |= _HIDDEN
        # Skip heading ids: they are usually slugs of the heading text and do not indicate a role.
        attr_keys = (
            ("class", "role")
            if re.fullmatch("h[1-6]", tag)
            else ("class", "role", "id")
        )
        for name in " ".join(values.get(key, "") for key in attr_keys).split():
            words = {word.lower() for word in _NAME_WORD.findall(name)}
            if _MAIN_NAME.fullmatch(name.lower()) and tag in ("div", "section", "td"):
                flags |= MAIN
            elif not words & _STATE_WORDS:
                hints |= words & _BOILERPLATE_WORDS
    if tag == "main":
        return parent_flags & ~FURNITURE | flags
    if hints:
        flags |= (
            _BYLINE
            if hints == {"header"} and parent_flags & (ARTICLE | MAIN)
            else FURNITURE
        )
    return parent_flags | flags


class _Element(NamedTuple):
    """An open element on the parser stack.

    Attributes:
        block: Stack index of the nearest block element.
        number: Token index of the start tag.
        characters: Number of text characters emitted before the start tag.
    """

    tag: str
    flags: int
    block: int
    slot: int
    number: int
    characters: int


class _BlockParser:
    """Parser that tracks open elements roughly as a browser does, without building a DOM tree."""

    def __init__(self, tokens: list[tuple], wrapper_indices: Collection[int] = ()):
        self.blocks = []
        self.pieces = []
        self.around_headline = []
        self.stack = [_Element("", 0, 0, 0, -1, 0)]
        self.open_tags = Counter()
        self.shared_depth = 0
        self.characters = 0
        self.last_headline = -1
        for token_index, (text, _, closing, tag, attributes, bracket) in enumerate(
            tokens
        ):
            if closing:
                self.close(tag.lower())
            elif tag:
                self.open(
                    tag.lower(), attributes, token_index, token_index in wrapper_indices
                )
            elif text or bracket:
                self.read(text or bracket)
        self.end_block()
        self._pop_to(1)

    def open(
        self, tag: str, attributes: str, token_index: int, is_wrapper: bool
    ) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLIED_END_TAGS.get(
                self.stack[self.stack[-1].block].tag, ()
            ):
                self._pop_to(self.stack[-1].block)
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        parent = self.stack[-1]
        flags = (
            parent.flags
            if is_wrapper
            else _element_flags(tag, attributes, parent.flags)
        )
        block_index, slot = parent.block, parent.slot
        if tag in _BLOCK_TAGS:
            path_segment = f"/{tag}.{''.join(_FIRST_CLASS.findall(attributes))}"
            block_index = len(self.stack)
            slot = zlib.crc32(path_segment.encode(), slot)
        self.stack.append(
            _Element(tag, flags, block_index, slot, token_index, self.characters)
        )
        self.open_tags[tag] += 1
        if tag == "h1":
            self.last_headline = token_index

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self.open_tags[tag]:
            depth = len(self.stack) - 1
            while self.stack[depth].tag != tag:
                depth -= 1
            self._pop_to(depth)

    def read(self, text: str) -> None:
        element = self.stack[-1]
        is_inline_boilerplate = (
            element.flags & ~self.stack[element.block].flags & FURNITURE
        )
        if not element.flags & _HIDDEN and not is_inline_boilerplate:
            self.pieces.append((_decode_entities(text), element.flags))

    def end_block(self) -> None:
        if not self.pieces:
            return
        pieces, self.pieces = self.pieces, []
        text = " ".join("".join(piece for piece, _ in pieces).split())
        if text:
            flags = reduce(or_, (flags for _, flags in pieces)) & ~LINKS
            if 2 * sum(
                len(piece.strip()) for piece, mask in pieces if mask & LINKS
            ) > len(text):
                flags |= LINKS
            if flags & _BYLINE and not flags & HEADLINE:
                flags |= FURNITURE
            self.blocks.append(
                Block(text, flags, self.shared_depth, self.stack[-1].slot)
            )
            self.shared_depth = len(self.stack)
            self.characters += len(text)

    def _pop_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            element = self.stack.pop()
            self.open_tags[element.tag] -= 1
            is_wrapper_candidate = (
                element.flags & FURNITURE and element.tag in _WRAPPER_TAGS
            )
            if is_wrapper_candidate and element.number < self.last_headline:
                self.around_headline.append(
                    (element.number, self.characters - element.characters)
                )
        self.shared_depth = min(self.shared_depth, depth)


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # Truncate to stay under Python's int conversion limit; no code point needs eight digits.
        text = re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)
    return html.unescape(text)
