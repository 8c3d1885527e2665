"""Deduplicate substrings across documents using Burrows-Wheeler interval expansion.

A suffix array of the whole corpus would not fit in one task. Instead, the text is partitioned so
that identical windows of ``min_bytes`` bytes are routed to the same block.

1. A window's anchor (minimizer) is the smallest hash of its shorter substrings, so equal windows
   have equal anchors. A global count gives each anchor's frequency and first location.
2. Windows with a unique anchor cannot be duplicates. The rest are partitioned by their anchor's
   first location. Adjacent windows of a duplicate passage share it and are shuffled as one segment.
3. Each block is suffix-sorted, and interval expansion on its BWT groups the suffixes that share
   a prefix of ``min_bytes`` bytes. Each group keeps the occurrences with the smallest ``doc_id``.
4. Windows with very frequent anchors are salted across blocks to avoid skew. Those kept within
   their own block are deduplicated across blocks in a second pass.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersentry.llm import batches
from ordersentry.llm.batches import (
    run_start_mask,
    flatten_bytes,
    lengths_to_offsets,
    to_binary_array,
    concat_ranges,
    mix_hashes,
)
from ordersentry.llm.census import Shards, HashOccurrences, lookup_frequencies
from ordersentry.llm.frames import group_evenly, stored, materialise_result
from ordersentry.llm.suffixes import (
    bounded_lcp_array,
    burrows_wheeler_transform,
    suffix_array,
)

# Salt anchors that occur more than 2 ** COMMON_LEVEL times, so that each anchor location
# contributes at most about 1 MB to a block.
COMMON_LEVEL = 11
LOCALITY_BYTES = 512
TEXT_BYTES_PER_BLOCK = 512 << 10

_HASH_BATCH_SIZE = 1 << 15
_MAX_DOC_ID = np.iinfo(np.int64).max
_SEGMENT_SCHEMA = (
    "block long, shard long, start long, doc_id long, salted boolean, content binary"
)
_MATCH_SCHEMA = "shard long, start long, end long, doc_id long, undecided binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte
    offsets (end exclusive), and the ``kept`` bytes. A span boundary may split a UTF-8 character.

    Matching uses the original input, so the first occurrence of a passage is kept, as are repeats
    within one document. Null text is treated as empty. Rows with the same id are not deduplicated
    against each other, and null ids sort last. Texts are never truncated. Other columns are
    ignored, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    shards = Shards.of(docs)
    spans = materialise_result(
        docs.sparkSession, lambda: _find_duplicate_spans(shards, min_bytes)
    )
    return shards.revisit(spans, _remove_spans, _RESULT_SCHEMA)


def _find_duplicate_spans(shards: Shards, width: int) -> DataFrame:
    """Return the spans to remove, which may overlap.

    Each row has a span length and its start offsets in a shard's concatenated text.
    """
    blocks = max(math.ceil(shards.text_bytes / TEXT_BYTES_PER_BLOCK), shards.count)
    anchor_stats = shards.census(partial(_anchor_occurrences, width=width))
    route = partial(
        _route_segments, width=width, blocks=blocks, common_level=COMMON_LEVEL
    )
    segments = group_evenly(
        shards.revisit(anchor_stats, route, _SEGMENT_SCHEMA), "block"
    )
    matches = stored(
        segments.applyInArrow(
            lambda block: _find_block_duplicates(block, width), _MATCH_SCHEMA
        )
    )

    # A block reports an undecided window only for its smallest doc_id. Collecting that document's
    # offsets limits each window to one row per block, regardless of how often it is duplicated.
    undecided = matches.filter("undecided IS NOT NULL")
    occurrences = undecided.groupBy("undecided", "doc_id", "shard").agg(
        F.collect_list("start").alias("starts")
    )
    with_owner = occurrences.withColumn(
        "owner", F.min("doc_id").over(Window.partitionBy("undecided"))
    )
    cross_block = with_owner.filter("doc_id > owner").select(
        "shard", "starts", F.lit(width)
    )
    within_block = matches.filter("undecided IS NULL")
    length = (F.col("end") - F.col("start")).alias("length")
    return within_block.select("shard", F.array("start").alias("starts"), length).union(
        cross_block
    )


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor."""

    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def _anchor_runs(data: np.ndarray, offsets: np.ndarray, width: int) -> _AnchorRuns:
    # Longer anchors produce fewer chance matches, but each covers fewer windows.
    anchor_bytes = math.ceil(width * 0.64)
    sizes = np.diff(offsets)
    window_counts = np.maximum(sizes - width + 1, 0)
    # Label each byte: 0 where no window starts, otherwise 1 or 2, alternating between documents.
    labels = np.column_stack(
        [np.cumsum(window_counts > 0) % 2 + 1, np.zeros_like(sizes)]
    )
    label_counts = np.column_stack([window_counts, sizes - window_counts])
    byte_labels = np.repeat(labels.ravel().astype(np.uint8), label_counts.ravel())

    runs = [(np.empty(0, int), np.empty(0, int), np.empty(0, np.uint64))]
    for chunk_start in range(0, len(data) - width + 1, _HASH_BATCH_SIZE):
        chunk = data[chunk_start : chunk_start + _HASH_BATCH_SIZE + width - 1]
        hashes = batches.window_hashes(chunk, anchor_bytes)
        minima = batches.sliding_reduce(
            mix_hashes(hashes), width - anchor_bytes + 1, np.minimum
        )
        chunk_labels = byte_labels[chunk_start : chunk_start + len(minima)]
        starts = np.flatnonzero(run_start_mask(minima) | run_start_mask(chunk_labels))
        lengths = np.diff(starts, append=len(minima))
        valid = chunk_labels[starts] > 0
        runs.append(
            (
                starts[valid] + chunk_start,
                lengths[valid],
                mix_hashes(minima[starts[valid]]),
            )
        )
    return _AnchorRuns(*map(np.concatenate, zip(*runs)))


def _anchor_occurrences(shard: pa.Table, width: int) -> HashOccurrences:
    runs = _anchor_runs(*flatten_bytes(shard["text"]), width)
    return HashOccurrences(
        runs.anchors, 1 + (runs.lengths - 1) // width, runs.starts // LOCALITY_BYTES
    )


def _route_segments(
    shard: pa.Table, anchor_stats: pa.Table, width: int, blocks: int, common_level: int
) -> pa.Table:
    """Return a shard's candidate duplicate segments, each assigned to a block."""
    shard_id = shard["shard"][0]
    data, offsets = flatten_bytes(shard["text"])
    runs = _anchor_runs(data, offsets, width)
    levels, locations = lookup_frequencies(runs.anchors, anchor_stats)
    repeated = levels > 0
    starts = runs.starts[repeated]
    lengths = runs.lengths[repeated]
    locations = locations[repeated]

    num_salts = 1 << np.maximum(levels[repeated].astype(int) - common_level, 0)
    salt_hashes = mix_hashes(
        (starts // (8 * LOCALITY_BYTES) + (shard_id.as_py() << 32)).astype(np.uint64)
    )
    block_ids = (
        locations + (salt_hashes >> np.uint64(16)).astype(int) % num_salts
    ) % blocks
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    skipped = starts - lengths_to_offsets(lengths)[:-1]
    boundaries = np.flatnonzero(
        run_start_mask(block_ids)
        | run_start_mask(num_salts > 1)
        | run_start_mask(row_idx)
        | run_start_mask(skipped)
    )
    sizes = np.add.reduceat(lengths, boundaries) + width - 1
    content = [
        data[start : start + size].tobytes()
        for start, size in zip(starts[boundaries], sizes)
    ]
    return pa.table(
        {
            "block": block_ids[boundaries],
            "shard": pa.repeat(shard_id, len(boundaries)),
            "start": starts[boundaries],
            "doc_id": shard["doc_id"]
            .fill_null(_MAX_DOC_ID)
            .to_numpy()[row_idx[boundaries]],
            "salted": num_salts[boundaries] > 1,
            "content": pa.array(content, pa.binary()),
        }
    )


def _find_block_duplicates(block: pa.Table, width: int) -> pa.Table:
    """Return a block's duplicate spans and the salted windows that need a cross-block check."""
    doc_ids, shard_ids, starts, salted = (
        block[name].to_numpy() for name in ("doc_id", "shard", "start", "salted")
    )
    # Deduplicate identical segments before the transform, keeping the smallest doc_id of each.
    encoded = block["content"].combine_chunks().dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    data, offsets = flatten_bytes(encoded.dictionary)
    min_doc_ids = np.full(len(offsets) - 1, _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    window_counts = np.diff(offsets) - width + 1
    window_doc_ids = np.full(len(data), _MAX_DOC_ID)
    window_doc_ids[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        min_doc_ids, window_counts
    )

    order = suffix_array(data, width)
    group_starts = np.flatnonzero(
        bounded_lcp_array(burrows_wheeler_transform(data, order), width) < width
    )
    owner_ids = np.empty_like(window_doc_ids)
    owner_ids[order] = np.repeat(
        np.minimum.reduceat(window_doc_ids[order], group_starts),
        np.diff(group_starts, append=len(data)),
    )

    segment_idx = np.repeat(np.arange(len(block)), window_counts[content_ids])
    positions = concat_ranges(offsets[content_ids], window_counts[content_ids])
    is_duplicate = owner_ids[positions] < doc_ids[segment_idx]
    undecided = ~is_duplicate & salted[segment_idx]
    boundaries = np.flatnonzero(
        run_start_mask(is_duplicate) | run_start_mask(segment_idx) | undecided
    )
    lengths = np.diff(boundaries, append=len(segment_idx)) + width - 1
    output_mask = is_duplicate[boundaries] | undecided[boundaries]
    boundaries, lengths = boundaries[output_mask], lengths[output_mask]
    span_starts = (starts - offsets[content_ids])[segment_idx[boundaries]] + positions[
        boundaries
    ]
    contents = [
        data[pos : pos + width].tobytes() if is_undecided else None
        for pos, is_undecided in zip(positions[boundaries], undecided[boundaries])
    ]
    return pa.table(
        {
            "shard": shard_ids[segment_idx[boundaries]],
            "start": span_starts,
            "end": span_starts + lengths,
            "doc_id": doc_ids[segment_idx[boundaries]],
            "undecided": pa.array(contents, pa.binary()),
        }
    )


def _remove_spans(shard: pa.Table, spans: pa.Table) -> pa.Table:
    data, offsets = flatten_bytes(shard["text"])
    start_lists = spans["starts"].combine_chunks()
    starts = start_lists.flatten().to_numpy()
    ends = (
        starts
        + spans["length"].to_numpy()[pc.list_parent_indices(start_lists).to_numpy()]
    )
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    boundaries = np.flatnonzero(
        run_start_mask(row_idx) | (starts > np.roll(max_ends, 1))
    )
    starts = starts[boundaries]
    ends = np.maximum.reduceat(max_ends, boundaries)
    row_idx = row_idx[boundaries]

    gaps = zip(np.append(0, ends), np.append(starts, len(data)))
    kept_bytes = np.concatenate([data[start:end] for start, end in gaps])
    span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    relative_spans = pa.StructArray.from_arrays(
        [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), relative_spans
            ),
            "kept": to_binary_array(
                kept_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
            ),
        }
    )
