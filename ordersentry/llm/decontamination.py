"""Find benchmark text in training documents by winnowing, with DataFrame operations only.

Both sides hash every n-gram of ``k`` words and keep the smallest hash of each sliding window as a
fingerprint (Schleimer, Wilkerson and Aiken, 2003). A shared window therefore has a shared
fingerprint at the same word. Fingerprints are joined, and each match is extended in both directions
by comparing the actual words, so neither the hash function nor its collisions affect the result.
"""

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersentry.functions.sql import explode_rows, with_columns
from ordersentry.llm import frames
from ordersentry.llm.bloom import BloomFilter
from ordersentry.llm.frames import (
    or_empty,
    row_key,
    stored,
    materialise_result,
    with_key,
)
from ordersentry.operators.groups import salted_join

# Words consist of digits, ASCII letters in either case, and all non-ASCII characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Java regexes use a lookup table for listed characters, but test ranges sequentially.
_WORD = "[^" + "".join(rf"\x{ord(character):02x}" for character in _SEPARATORS) + "]+"

NGRAM_WORDS = 5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find where each document shares ``window`` consecutive words with a benchmark item.

    A shorter item must match in full; one without words matches nothing. Returns one row per input
    row: ``doc_id``, ``n_words``, the maximal ``spans`` of matched words (0-based, end-exclusive),
    their total length ``n_hit``, the sorted matching ``item_ids``, and ``contaminated``.

    A null text has no words. Duplicate documents each get a row, and duplicate items count once;
    an item with a null id is matched but not listed. Texts are never truncated and other columns
    are ignored. If the benchmark is empty, no document is contaminated.
    """
    key = row_key("doc_id", "text").alias("key")
    n_words = F.regexp_count(or_empty("text"), F.lit(_WORD)).cast("long")
    word_counts = docs.select(key, "doc_id", n_words.alias("n_words"))
    return word_counts.join(
        _find_contaminated_rows(docs, benchmark, window), "key", "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(spans, array()) AS spans",
        "coalesce(aggregate(spans, 0L, (n, span) -> n + span.end - span.start), 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "spans IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    contaminated_keys = _find_contaminated_rows(docs, benchmark, window).select("key")
    return (
        with_key(docs, row_key("doc_id", "text"))
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def _tokenise(df: DataFrame, id_column: Column) -> DataFrame:
    normalised = F.translate(
        or_empty("text"),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    words = F.array_remove(F.split(normalised, " "), "")
    # Generators stop Spark from inlining these expressions and recomputing them at each later use.
    tokenised = df.select(id_column, F.explode(F.array(words)).alias("words"))
    return tokenised.selectExpr(
        "*", "explode(array(transform(words, w -> xxhash64(w)))) AS hashes"
    )


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return the ``key``, ``spans`` and ``item_ids`` of each contaminated row."""
    if window < 1:
        raise ValueError("window must be positive")

    def build_spans() -> DataFrame:
        texts = _tokenise(docs, row_key("doc_id", "text").alias("key"))
        matches = _find_matching_ranges(
            texts, _tokenise(benchmark, F.col("item_id")), window
        )
        matches_by_doc = matches.groupBy("key").agg(
            F.collect_set(F.struct("start", "end")).alias("ranges"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        return _merge_ranges(matches_by_doc)

    return materialise_result(docs.sparkSession, build_spans)


def _winnow_fingerprints(
    texts: DataFrame, windows: Mapping[int, int | str], max_window: int
) -> DataFrame:
    """Select the n-grams that have the smallest hash in some window of words, keeping all ties.

    ``windows`` maps n-gram length to window size. A fingerprint has its position ``at`` and, as
    ``context``, the words that a ``max_window`` around it can cover, ``lead`` of which precede it.
    """
    radius = max(max_window - NGRAM_WORDS, 0)
    ngram_specs = [
        {"gram": str(length), "rivals": f"{size} - {length}"}
        for length, size in windows.items()
    ]
    starts = "IF(size(words) >= gram + rivals, sequence(0, size(words) - gram), NULL)"
    positions = texts.selectExpr("*", explode_rows(ngram_specs)).selectExpr(
        "*", f"explode({starts}) AS at"
    )

    # Compute neighbouring n-grams as columns of plain arithmetic on word hashes. That uses
    # codegen and is several times faster than array functions, which Spark interprets.
    masks = {f"mask{n}": f"IF(gram > {n}, -1L, 0L)" for n in range(NGRAM_WORDS)}
    word_indices = range(2 * radius + NGRAM_WORDS)
    word_hashes = {
        f"word{n}": f"coalesce(get(hashes, at + {n - radius}), 0L)"
        for n in word_indices
    }
    ngram_hashes = {
        f"gram{i}": " ^ ".join(
            f"((word{i + n} >>> {n}) & mask{n})" for n in range(NGRAM_WORDS)
        )
        for i in range(2 * radius + 1)
    }

    def count_not_smaller(neighbours: range, limit: str) -> str:
        return f"least({limit}, {_count_leading_true(f'gram{n} >= gram{radius}' for n in neighbours)})"

    left_count = count_not_smaller(range(radius - 1, -1, -1), "at")
    right_count = count_not_smaller(
        range(radius + 1, 2 * radius + 1), "size(words) - gram - at"
    )
    fingerprint_expr = (
        f"IF({left_count} + {right_count} >= rivals, array(gram{radius}), NULL)"
    )
    return (
        with_columns(with_columns(positions, masks | word_hashes), ngram_hashes)
        .selectExpr(*texts.columns, "at", f"explode({fingerprint_expr}) AS fingerprint")
        .withColumn("lead", F.least("at", F.lit(radius)))
        .withColumn(
            "context", F.expr(f"slice(words, at - lead + 1, lead + {max_window})")
        )
        .drop("words", "hashes")
    )


def _find_matching_ranges(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Find the word ranges shared by a text and an item that span at least that item's window.

    Short items have short windows. Texts are winnowed with the shortest window of each n-gram
    length, whose fingerprints include those of all longer windows, so one scan covers all items.
    If the items are too large to broadcast, the texts are prefiltered with a Bloom filter instead,
    and the skewed fingerprints of widely quoted passages are salted.
    """
    items = items.withColumn("width", F.least(F.size("words"), F.lit(window))).filter(
        "width > 0"
    )
    widths = {
        window,
        *(row.width for row in items.select("width").distinct().collect()),
    }
    min_windows = {
        min(width, NGRAM_WORDS): width for width in sorted(widths, reverse=True)
    }
    item_windows = {
        length: f"IF(least(width, {NGRAM_WORDS}) = {length}, width, NULL)"
        for length in min_windows
    }
    item_columns = (
        "fingerprint",
        "item_id",
        "width",
        "lead AS item_lead",
        "context AS item_context",
    )
    item_fingerprints = stored(
        _winnow_fingerprints(items, item_windows, window)
        .selectExpr(*item_columns)
        .distinct()
    )
    doc_fingerprints = _winnow_fingerprints(texts, min_windows, window)
    if (
        item_fingerprints.agg(frames.estimated_broadcast_bytes()).first()[0]
        <= frames.BROADCAST_BYTES
    ):
        matches = doc_fingerprints.join(F.broadcast(item_fingerprints), "fingerprint")
    else:
        bloom_filter = BloomFilter.of(
            item_fingerprints.select("fingerprint"), bits_per_key=16
        )
        candidates = stored(
            doc_fingerprints.filter(bloom_filter.might_contain(F.col("fingerprint")))
        )
        matches = salted_join(candidates, item_fingerprints, "fingerprint")

    # Matches are rare, so array functions are fast enough. They also keep match extension out of
    # the generated loop over all words, which would otherwise be too long for the JVM to compile.
    def common_prefix_length(template: str) -> str:
        doc_words = template.format("context", "lead")
        item_words = template.format("item_context", "item_lead")
        is_equal = f"zip_with({doc_words}, {item_words}, (a, b) -> a <=> b)"
        return f"int(array_position(array_append({is_equal}, false), false) - 1)"

    extended_bounds = {
        "start": "at - " + common_prefix_length("reverse(slice({0}, 1, {1}))"),
        "end": "at + " + common_prefix_length("slice({0}, {1} + 1, size({0}))"),
    }
    ranges = matches.selectExpr(
        "key", "item_id", "width", explode_rows([extended_bounds])
    )
    return ranges.filter("end - start >= width")


def _count_leading_true(conditions: Iterable[str]) -> str:
    """Build SQL that counts the true conditions before the first that is false or null."""
    branches = [
        f"WHEN ({condition}) IS NOT TRUE THEN {i}"
        for i, condition in enumerate(conditions)
    ]
    return f"(CASE {' '.join(branches)} ELSE {len(branches)} END)" if branches else "0"


def _merge_ranges(matches_by_doc: DataFrame) -> DataFrame:
    """Merge ``ranges`` into ``spans`` by sorting starts and ends and splitting at the gaps."""
    bounds = (
        "struct(sort_array(ranges.start) AS starts, sort_array(ranges.end) AS ends)"
    )
    return matches_by_doc.selectExpr(
        "key", "item_ids", f"inline(array({bounds}))"
    ).selectExpr(
        "key",
        "item_ids",
        """zip_with(
            filter(starts, (edge, i) -> (edge <= get(ends, i - 1)) IS NOT TRUE),
            filter(ends, (edge, i) -> (edge >= get(starts, i + 1)) IS NOT TRUE),
            (low, high) -> struct(low AS start, high AS end)
        ) AS spans""",
    )
