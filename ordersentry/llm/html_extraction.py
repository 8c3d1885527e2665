"""Extract the main text of web pages, detecting each host's template with a suffix array.

The token streams of a host's pages are concatenated and suffix-sorted to find substrings repeated
across distinct pages. Unique text is kept, and two kinds of block are removed as boilerplate:

- Fixed text: blocks covered by substrings that occur on most of the host's pages.
- Rotating text, such as menus and adverts drawn from a pool: blocks in a layout slot whose words,
  across the whole host, are mostly covered by repeats. Classifying the slot rather than the
  individual block preserves an article that happens to be published twice.

A host may have several layouts, such as sections or language editions, none of them on most pages.
Both kinds are therefore also detected among just the pages that contain a slot. At that level,
duplicates of an article count as one page; otherwise a quotation in a republished article would be
misclassified as template text.

A large host is hash-partitioned into parts of bounded size, each with its own suffix array. Page
frequencies are summed over all partitions, so a page is compared with every page of its host.
The substring hashes are larger than the text, so partitions are stored compressed and the hashes
are aggregated in a few passes, each of which releases its shuffle data before the next.

Repetition cannot identify user comments, or any boilerplate on a host with very few pages. Markup
heuristics handle those cases.
"""

import marshal
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersentry.llm import batches
from ordersentry.llm.batches import (
    run_start_mask,
    flatten_bytes,
    lengths_to_offsets,
    mix_hashes,
)
from ordersentry.llm.frames import (
    skew_join_groups,
    or_empty,
    shuffle_partitions,
    stored,
)
from ordersentry.llm.host_totals import (
    TOTALS_SCHEMA,
    PARTIAL_COUNT_SCHEMA,
    merge_partial_counts,
    assign_buckets,
    build_partial_counts,
    lookup_totals,
)
from ordersentry.llm.markup import (
    ARTICLE,
    FURNITURE,
    HEADLINE,
    LINKS,
    MAIN,
    extract_blocks,
)
from ordersentry.llm.suffixes import sparse_suffix_array
from ordersentry.llm.urls import url_host

PART_BYTES = 2 << 20
# Pages per partition when pages are large. With only a few, all their text would become candidates.
PART_PAGES = 64
COUNTING_PASSES = 3

_ROW_BYTES = 256
_BLOCK_FIELDS = dict(
    texts=pa.string(), flags=pa.int8(), depths=pa.int32(), slots=pa.int64()
)
# Reserved bucket for per-partition statistics on the slots that occur on most of a host's pages.
_COMMON_SLOTS = -1


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for detecting a host's template.

    Attributes:
        min_tokens: Minimum length of a repeated substring, in words and block separators.
        share: Fraction of the host's or slot's pages that must contain it (at least two pages).
        cover: Fraction of a block's words that such repeats must cover for it to be removed.
        article_share: Stricter ``share`` for text that markup places in the article.
        article_cover: Stricter ``cover`` for article text.
        article_pages: Minimum page count for article text, for a slot, and for a slot's text.
        novelty: A slot is rotating if its unique-word ratio is below this times the main slot's.
    """

    min_tokens: int = 6
    share: float = 0.5
    cover: float = 0.6
    article_share: float = 0.8
    article_cover: float = 0.9
    article_pages: int = 5
    novelty: float = 0.5


def extract_main_text(
    pages: DataFrame, template: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` (one line per block) and ``n_chars``.

    ``n_template_blocks`` counts blocks removed as repeats, and ``n_marked_blocks`` counts all other
    removed blocks. The output has one row per input row. Null, empty or textless HTML yields empty
    text, malformed markup is parsed on a best-effort basis, and pages are never truncated. Pages
    without a host are grouped as one host. Duplicate rows count as separate pages, but template
    removal never drops all of a page's text. Other columns are ignored. Empty input yields no rows.
    """
    parts = _partition_by_host(pages)
    num_partitions = shuffle_partitions(pages.sparkSession)
    by_part = parts.repartition(num_partitions, "host", "part").groupBy("host", "part")

    def aggregate_counts(partial_counts: DataFrame) -> DataFrame:
        buckets = partial_counts.groupBy("host", "bucket")
        return buckets.applyInArrow(
            lambda bucket: _aggregate_bucket(bucket, template), TOTALS_SCHEMA
        )

    def apply_with_totals(
        totals_df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        cogrouped = by_part.cogroup(totals_df.groupBy("host", "part"))
        return cogrouped.applyInArrow(
            lambda part, totals: func(_deserialise_part(part), totals, template), schema
        )

    def run_counting_pass(pass_index: int) -> DataFrame:
        partial_counts = parts.mapInArrow(
            lambda rows: _partial_counts_for_pass(rows, pass_index, template),
            PARTIAL_COUNT_SCHEMA,
        )
        return stored(aggregate_counts(partial_counts))

    counts = reduce(DataFrame.union, map(run_counting_pass, range(COUNTING_PASSES)))
    layout_totals = aggregate_counts(
        apply_with_totals(counts, _count_layouts, PARTIAL_COUNT_SCHEMA)
    )
    all_totals = counts.withColumn("on_layouts", F.lit(False))
    all_totals = all_totals.unionByName(
        layout_totals.withColumn("on_layouts", F.lit(True))
    )

    id_schema = pages.select("page_id", "url").schema.toDDL()
    return apply_with_totals(
        all_totals,
        _extract_main_texts,
        f"{id_schema}, text string, n_chars long, n_template_blocks long, n_marked_blocks long",
    )


def _partition_by_host(pages: DataFrame) -> DataFrame:
    """Materialise one row per ``host`` and ``part``, with its compressed blocks in ``pages``."""
    with_host = pages.select(
        "page_id", "url", url_host("url").alias("host"), or_empty("html").alias("html")
    )
    total_bytes = F.sum(F.octet_length("html") + _ROW_BYTES).alias("bytes")
    host_stats = stored(
        with_host.groupBy("host").agg(F.count("*").alias("host_pages"), total_bytes)
    )
    num_parts = F.ceil(
        F.least(F.col("bytes") / PART_BYTES, F.col("host_pages") / PART_PAGES)
    )
    part_counts = host_stats.select("host", "host_pages", num_parts.alias("parts"))

    @F.arrow_udf("binary")
    def parse_blocks(html: pa.Array) -> pa.Array:
        parsed = (tuple(zip(*extract_blocks(page.as_py()))) for page in html)
        return pa.array(
            [batches.compress_bytes(marshal.dumps(fields)) for fields in parsed],
            pa.binary(),
        )

    with_counts = skew_join_groups(
        with_host,
        part_counts.filter("parts > 1"),
        "host",
        "host_pages",
        "page_id",
        "left",
    )
    with_counts = with_counts.fillna({"parts": 1})
    partitioned = with_counts.select(
        "page_id",
        "url",
        "host",
        "host_pages",
        "parts",
        F.pmod(F.xxhash64("page_id", "url"), "parts").alias("part"),
        parse_blocks(F.make_valid_utf8("html")).alias("blocks"),
    )
    partitioned = partitioned.repartition(
        shuffle_partitions(pages.sparkSession), "host", "part"
    )
    schema = "host string, part long, pages binary"
    return stored(
        partitioned.groupBy("host", "part").applyInArrow(_serialise_part, schema)
    )


def _serialise_part(part: pa.Table) -> pa.Table:
    """Serialise a partition to one row. Compressing pages together stores their template once."""
    block_type = pa.struct(
        {name: pa.list_(field) for name, field in _BLOCK_FIELDS.items()}
    )
    parsed = (
        marshal.loads(batches.decompress_bytes(blob))
        for blob in part["blocks"].to_pylist()
    )
    blocks = pa.array(
        [fields or ((),) * len(_BLOCK_FIELDS) for fields in parsed], block_type
    )
    part = part.drop_columns("blocks").append_column("blocks", blocks)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, part.schema) as writer:
        writer.write_table(part)
    payload = pa.array([batches.compress_bytes(sink.getvalue(), level=5)])
    return part.select(["host", "part"])[:1].append_column("pages", payload)


def _deserialise_part(row: pa.Table | pa.RecordBatch) -> pa.Table:
    return pa.ipc.open_stream(
        batches.decompress_bytes(row["pages"][0].as_py())
    ).read_all()


def _partial_counts_for_pass(
    parts: Iterator[pa.RecordBatch], pass_index: int, template: TemplateConfig
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for one pass's buckets. Each bucket belongs to exactly one pass."""
    for row in (
        batch.slice(index, 1) for batch in parts for index in range(len(batch))
    ):
        part = _deserialise_part(row)
        first_bucket = (
            zlib.crc32(row["host"][0].as_buffer()) + pass_index
        ) % COUNTING_PASSES
        if first_bucket < part["parts"][0].as_py():
            yield from _count_page_frequencies(
                part, first_bucket, template
            ).to_batches()


class _TokenStream:
    """A partition's concatenated tokens, with a separator before each page and after each block."""

    def __init__(self, part: pa.Table, width: int):
        self.blocks = part["blocks"].combine_chunks()
        self.width = width
        texts = self.blocks.field("texts")
        words = batches.split_words(texts.flatten())
        self.page_of_block = page_of_block = pc.list_parent_indices(texts).to_numpy()
        self.block_of_word = words.rows
        self.block_words = words.counts
        separators_before = 1 + np.arange(len(page_of_block)) + page_of_block
        self.word_places = (
            np.arange(len(words.ids)) + separators_before[self.block_of_word]
        )
        lengths = 1 + np.bincount(page_of_block, words.counts + 1, len(part)).astype(
            int
        )
        self.pages = np.repeat(np.arange(len(part)), lengths)

        self.symbols, hashes = np.zeros((2, len(self.pages) + width - 1), np.uint64)
        self.symbols[self.word_places] = words.ids + 1
        hashes[self.word_places] = batches.hash_words(words.vocabulary)[words.ids]
        # Hash the substring starting at each token, so its key is consistent across partitions.
        self.names = batches.window_hashes(hashes, width)
        self.whole = (
            np.arange(len(self.pages)) + width <= np.cumsum(lengths)[self.pages]
        )
        self.slots, self.slot_of_block = np.unique(
            self.per_block("slots"), return_inverse=True
        )

    def per_block(self, field: str) -> np.ndarray:
        return self.blocks.field(field).flatten().to_numpy()

    def covered_words(self, starts: np.ndarray) -> np.ndarray:
        """Count the words in each block covered by the substrings beginning at ``starts``."""
        covered = np.zeros(len(self.pages), bool)
        for offset in range(self.width):
            covered[starts + offset] = True
        return np.bincount(self.block_of_word, covered[self.word_places])

    def slot_keys(self, num_metrics: int) -> np.ndarray:
        """Return one key per metric and slot, consistent across partitions."""
        return mix_hashes(
            (self.slots << 8 | np.arange(1, num_metrics + 1)[:, None]).astype(np.uint64)
        )


def _count_distinct_pages(
    groups: np.ndarray, pages: np.ndarray, min_groups: int
) -> np.ndarray:
    pairs = np.sort(groups << 32 | pages)
    return np.bincount(pairs[run_start_mask(pairs)] >> 32, minlength=min_groups)


def _group_medians(
    groups: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the lower median of each group, or 0 for an empty group."""
    sizes = np.bincount(groups, minlength=num_groups)
    medians = np.zeros(num_groups, np.int64)
    midpoints = lengths_to_offsets(sizes)[:-1] + (sizes - 1) // 2
    span = values.max(initial=0) + 1
    medians[sizes > 0] = np.sort(groups * span + values)[midpoints[sizes > 0]] % span
    return medians


def _count_page_frequencies(
    part: pa.Table, first_bucket: int, template: TemplateConfig
) -> pa.Table:
    """Count a partition's distinct pages per suffix array interval and per slot.

    Only the suffixes and slots of the current counting pass are sorted and emitted.
    """

    def is_in_pass(keys: np.ndarray) -> np.ndarray:
        return assign_buckets(part, keys) % COUNTING_PASSES == first_bucket

    stream = _TokenStream(part, template.min_tokens)
    starts = np.flatnonzero(stream.whole & is_in_pass(stream.names))
    suffix_array = sparse_suffix_array(stream.symbols, starts, template.min_tokens)
    is_interval_start = run_start_mask(stream.names[suffix_array])
    interval_ids = np.cumsum(is_interval_start) - 1
    page_counts = _count_distinct_pages(interval_ids, stream.pages[suffix_array], 0)
    slot_page_counts = _count_distinct_pages(
        stream.slot_of_block, stream.page_of_block, 0
    )
    keys = np.append(stream.names[suffix_array[is_interval_start]], stream.slot_keys(1))
    in_pass = is_in_pass(keys)
    return build_partial_counts(
        part, keys[in_pass], np.append(page_counts, slot_page_counts)[in_pass]
    )


class _SlotTotals(NamedTuple):
    """Totals over the pages that contain a slot.

    A page's main slot is the one with the most words that cannot be fixed text. The ``main_``
    fields sum over each page's main slot, whichever slot that is. The ``leading_`` fields sum over
    the pages where this slot is the main slot.
    """

    words: np.ndarray
    unique_words: np.ndarray
    main_words: np.ndarray
    main_unique_words: np.ndarray
    leading_pages: np.ndarray
    leading_words: np.ndarray


class _RepeatIndex:
    """A partition with the host-wide page frequency of each of its substrings and slots."""

    def __init__(self, part: pa.Table, counts: pa.Table, template: TemplateConfig):
        self.part, self.template = part, template
        self.stream = stream = _TokenStream(part, template.min_tokens)
        self.host_pages = part["host_pages"][0].as_py() or len(part)
        self.most_pages = max(self.host_pages * template.share, 2)
        self.flags = stream.per_block("flags")
        self.unmarked = self.flags & (FURNITURE | LINKS) == 0

        starts = np.flatnonzero(stream.whole)
        page_counts = lookup_totals(
            np.append(stream.names[starts], stream.slot_keys(1)), counts
        )
        self.pages = np.zeros(len(stream.pages), np.int64)
        self.pages[starts], self.slot_pages = np.split(page_counts, [len(starts)])

        # Select template candidates. A substring belongs to the slot of its first word, and its
        # host-wide frequency is an upper bound on its frequency in that slot.
        starts = starts[self.pages[starts] >= template.article_pages]
        starts = starts[starts <= stream.word_places.max(initial=-1)]
        blocks = stream.block_of_word[np.searchsorted(stream.word_places, starts)]
        slot = stream.slot_of_block[blocks]
        is_candidate = self.pages[starts] >= template.share * self.slot_pages[slot]
        self.nominees, self.peers = (
            starts[is_candidate],
            self.slot_pages[slot[is_candidate]],
        )
        self.keys = (
            mix_hashes(stream.names[self.nominees])
            + stream.slot_keys(1)[0, slot[is_candidate]]
        )
        self.all_keys = np.append(self.keys, stream.slot_keys(len(_SlotTotals._fields)))

    def tallies(self) -> pa.Table:
        """Return the partition's page count per candidate and slot, and its partial slot totals."""
        stream = self.stream
        _, first_indices, key_ids = np.unique(
            self.keys, return_index=True, return_inverse=True
        )
        page_counts = np.zeros(len(self.keys))
        page_counts[first_indices] = _count_distinct_pages(
            key_ids, stream.pages[self.nominees], 0
        )

        pairs = stream.page_of_block << 32 | stream.slot_of_block
        pairs, pair_of_block = np.unique(pairs, return_inverse=True)
        page, slot = np.divmod(pairs, 1 << 32)
        block_stats = (
            stream.block_words,
            stream.block_words - stream.covered_words(np.flatnonzero(self.pages > 1)),
            stream.block_words * self.unmarked,
            (stream.block_words - stream.covered_words(self.nominees)) * self.unmarked,
        )
        words, unique, unmarked, uncovered = (
            np.bincount(pair_of_block, counts) for counts in block_stats
        )
        main = np.lexsort((-unmarked, -uncovered, page))[np.searchsorted(page, page)]
        is_main = main == np.arange(len(pairs))
        pair_stats = _SlotTotals(
            words, unique, words[main], unique[main], is_main, words * is_main
        )
        counts = np.concatenate(
            [page_counts, *(np.bincount(slot, metric) for metric in pair_stats)]
        )

        is_common = self.slot_pages >= max(self.most_pages, self.template.article_pages)
        sums = np.column_stack(
            [np.bincount(slot, metric) for metric in (words, unique, unmarked)]
        )
        common_row = {name: self.part[name][:1] for name in ("host", "part")}
        common_row |= {
            "bucket": [_COMMON_SLOTS],
            "keys": [stream.slots[is_common].tobytes()],
        }
        common_row["counts"] = [sums[is_common].astype(np.uint32).tobytes()]
        return pa.concat_tables(
            [
                build_partial_counts(self.part, self.all_keys, counts),
                pa.table(common_row),
            ]
        )

    def template_blocks(self, layout_totals: pa.Table) -> np.ndarray:
        """Return a mask of the blocks in the host-wide template or their own layout's template."""
        stream, template = self.stream, self.template
        is_common = layout_totals["bucket"].to_numpy() == _COMMON_SLOTS
        page_counts, sums = np.split(
            lookup_totals(self.all_keys, layout_totals.filter(~is_common)),
            [len(self.keys)],
        )
        slots = _SlotTotals(*np.split(sums, len(_SlotTotals._fields)))
        min_unique_ratio = template.novelty * slots.main_unique_words / slots.main_words
        main_share = np.maximum(
            slots.leading_pages / self.slot_pages,
            slots.leading_words / slots.main_words,
        )
        is_rotating_slot = (slots.unique_words < min_unique_ratio * slots.words) & (
            main_share < 0.5
        )
        rotating_pages = (self.slot_pages * is_rotating_slot)[stream.slot_of_block]

        host_slots = flatten_bytes(layout_totals.filter(is_common)["totals"])[0].view(
            np.int64
        )
        rotates_on_host = np.isin(stream.slots, host_slots)[stream.slot_of_block]
        article_threshold = max(
            self.host_pages * template.article_share, template.article_pages
        )
        thresholds = (
            (self.most_pages, template.share),
            (article_threshold, template.article_share),
        )

        # A word's page frequency is that of the most frequent substring covering it.
        padded = np.append(
            np.ones(stream.width - 1, np.int64), np.maximum(self.pages, 1)
        )
        word_pages = batches.sliding_reduce(padded, stream.width, np.maximum)[
            stream.word_places
        ]
        block_pages = _group_medians(stream.block_of_word, word_pages, len(self.flags))

        def classify_blocks(copy_counts: np.ndarray) -> np.ndarray:
            min_pages = np.maximum(
                template.article_pages + copy_counts - 1, 2 * copy_counts
            )
            is_frequent = page_counts >= min_pages[stream.pages[self.nominees]]
            coverage = []
            for min_host_pages, min_share in thresholds:
                slot_starts = self.nominees[
                    is_frequent & (page_counts >= min_share * self.peers)
                ]
                starts = np.append(
                    np.flatnonzero(self.pages >= min_host_pages), slot_starts
                )
                coverage.append(stream.covered_words(starts) / stream.block_words)
            is_fixed = np.where(
                (self.flags & (ARTICLE | MAIN) > 0) & (self.flags & FURNITURE == 0),
                coverage[1] >= template.article_cover,
                coverage[0] >= template.cover,
            )
            copy_counts = copy_counts[stream.page_of_block]
            min_pages = min_pages[stream.page_of_block]
            is_duplicate = (copy_counts > 1) & (block_pages < 2 * copy_counts)
            is_rotating = (
                rotates_on_host | (rotating_pages >= min_pages) & ~is_duplicate
            )
            return is_fixed | is_rotating & (self.flags & (ARTICLE | HEADLINE) == 0)

        # Estimate each page's copy count from the page frequency of its non-template text.
        # If it has no such text, fall back to its rarest unmarked block.
        num_pages = len(self.part)
        is_content = (self.unmarked & ~classify_blocks(np.ones(num_pages)))[
            stream.block_of_word
        ]
        copy_counts = _group_medians(
            stream.pages[stream.word_places[is_content]],
            word_pages[is_content],
            num_pages,
        )
        min_block_pages = np.full(num_pages, self.host_pages)
        np.minimum.at(
            min_block_pages,
            stream.page_of_block[self.unmarked],
            block_pages[self.unmarked],
        )
        return classify_blocks(np.where(copy_counts > 0, copy_counts, min_block_pages))


def _count_layouts(
    part: pa.Table, counts: pa.Table, template: TemplateConfig
) -> pa.Table:
    return _RepeatIndex(part, counts, template).tallies()


def _find_rotating_slots(slot_stats: pa.Table, template: TemplateConfig) -> np.ndarray:
    """Return the common slots whose unique-word ratio is far below the main slot's."""
    slots, slot_indices = np.unique(
        flatten_bytes(slot_stats["keys"])[0].view(np.int64), return_inverse=True
    )
    if not len(slots):
        return slots
    counts = (
        flatten_bytes(slot_stats["counts"])[0]
        .view(np.uint32)
        .reshape(len(slot_indices), -1)
    )
    words, unique, unmarked = (np.bincount(slot_indices, metric) for metric in counts.T)
    main = np.lexsort((slots, unmarked))[-1]
    return slots[unique < template.novelty * unique[main] / words[main] * words]


def _aggregate_bucket(bucket: pa.Table, template: TemplateConfig) -> pa.Table:
    if bucket["bucket"][0].as_py() != _COMMON_SLOTS:
        return merge_partial_counts(bucket)
    slots = pa.repeat(_find_rotating_slots(bucket, template).tobytes(), len(bucket))
    return bucket.select(["host", "part", "bucket"]).append_column("totals", slots)


def _extract_main_texts(
    part: pa.Table, totals: pa.Table, template: TemplateConfig
) -> pa.Table:
    repeat_index = _RepeatIndex(
        part, totals.filter(pc.invert(totals["on_layouts"])), template
    )
    is_template = repeat_index.template_blocks(totals.filter(totals["on_layouts"]))

    stream = repeat_index.stream
    texts = stream.blocks.field("texts").flatten()
    sizes = pc.utf8_length(texts).to_numpy()
    flags = stream.per_block("flags")
    depths = stream.per_block("depths")
    offsets = lengths_to_offsets(
        stream.blocks.field("texts").value_lengths().to_numpy()
    )
    selected = np.zeros(len(texts), bool)
    for page in map(slice, offsets, offsets[1:]):
        selected[page] = _select_main_blocks(
            sizes[page], flags[page], depths[page], is_template[page]
        )

    lines = pa.ListArray.from_arrays(
        lengths_to_offsets(selected)[offsets].astype(np.int32), texts.filter(selected)
    )
    text = pc.binary_join(lines, "\n")
    return pa.table(
        {
            "page_id": part["page_id"],
            "url": part["url"],
            "text": text,
            "n_chars": pc.utf8_length(text).cast(pa.int64()),
            "n_template_blocks": np.diff(
                lengths_to_offsets(~selected & is_template)[offsets]
            ),
            "n_marked_blocks": np.diff(
                lengths_to_offsets(~selected & ~is_template)[offsets]
            ),
        }
    )


def _select_main_blocks(
    sizes: np.ndarray, flags: np.ndarray, depths: np.ndarray, is_template: np.ndarray
) -> np.ndarray:
    """Return a mask of the blocks that make up one page's main text."""
    unmarked = flags & FURNITURE == 0
    article = unmarked & (flags & ARTICLE > 0)
    if not article.any():
        article = unmarked & (flags & MAIN > 0)
    selected = unmarked & ~is_template
    # Keep an article that is mostly repeats: it duplicates other articles and is not a template.
    if 2 * sizes[article & is_template].sum() >= sizes[article].sum():
        selected |= article
    if not selected.any():
        selected = unmarked
    selected = selected & ((flags & LINKS == 0) | (flags & (ARTICLE | HEADLINE) > 0))

    headlines = selected & (flags & HEADLINE > 0)
    total_chars = sizes[selected].sum()
    if (headlines & article).any() or 4 * sizes[selected & article].sum() > total_chars:
        return (
            selected & article
            if (headlines & article).any()
            else selected & article | headlines
        )
    for container in _headline_containers(depths, headlines):
        if 2 * sizes[selected & container & ~headlines].sum() >= total_chars:
            return selected & container
    return selected


def _headline_containers(
    depths: np.ndarray, headlines: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a block mask for each element enclosing the first headline, innermost first."""
    if headlines.any():
        for depth in np.unique(depths)[::-1]:
            element_ids = np.cumsum(depths < depth)
            yield element_ids == element_ids[headlines.argmax()]
