"""Count hash frequencies across the corpus and return them to the shards that contain each hash.

A corpus has about as many shingles or anchors as words, and a Spark row for each would be
several times the size of the text. Documents are therefore partitioned into shards of bounded
size, and each shard emits its pre-aggregated hash counts as one packed array per hash bucket.
Each bucket sums the partial counts and returns the frequencies in the same order. However common
a hash is, its bucket receives it at most once per shard.

Packing is only worthwhile while an array holds a dozen hashes or more. Beyond about 700 GB of
text, shard size therefore grows with the square root of the corpus size, to 100 MB at 100 TB.

Within a bucket, hashes are truncated to 32 bits. A collision can only increase a count, so a hash
reported as unique is guaranteed to be unique.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ordersentry.llm.batches import (
    run_start_mask,
    flatten_bytes,
    lengths_to_offsets,
    to_binary_array,
    mix_hashes,
)
from ordersentry.llm.frames import group_evenly, group_count, or_empty

SHARD_BYTES = 8 << 20

_ROW_BYTES = 32
_PARTIAL_COUNT_SCHEMA = (
    "shard long, bucket long, hashes binary, counts binary, places binary"
)
_FREQUENCY_SCHEMA = "shard long, bucket long, levels binary, homes binary"


class HashOccurrences(NamedTuple):
    """The hashes found in a shard, with optional weights and 16-bit positions in the shard."""

    hashes: np.ndarray
    weights: np.ndarray | None = None
    places: np.ndarray | None = None


class Frequencies(NamedTuple):
    """Corpus-wide statistics for each hash occurrence.

    Attributes:
        levels: The base-2 logarithm of the hash's total weight, rounded up; 0 if it is unique.
        homes: An id for the first shard and position with the hash, if ``places`` were given.
    """

    levels: np.ndarray
    homes: np.ndarray


@dataclass(frozen=True)
class Shards:
    """Evenly sharded ``doc_id`` and ``text``. All passes in one query reuse the same shuffle."""

    rows: GroupedData
    count: int
    text_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Shards":
        texts = docs.select(
            F.col("doc_id").cast("long"), or_empty("text").alias("text")
        )
        num_rows, text_bytes = texts.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        text_bytes = text_bytes or 0
        total_bytes = text_bytes + _ROW_BYTES * num_rows
        num_shards = group_count(
            docs.sparkSession,
            total_bytes,
            max(SHARD_BYTES, 10 * math.isqrt(total_bytes)),
        )
        sharded = texts.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id", "text"), num_shards)
        )
        return cls(group_evenly(sharded, "shard"), num_shards, text_bytes)

    def census(
        self, extract_hashes: Callable[[pa.Table], HashOccurrences]
    ) -> DataFrame:
        """Count the extracted hashes across shards. Read the result with ``lookup_frequencies``."""
        num_buckets = self.count
        partial_counts = self.rows.applyInArrow(
            lambda shard: _count_shard_hashes(
                shard["shard"][0], extract_hashes(_sort_shard(shard)), num_buckets
            ),
            _PARTIAL_COUNT_SCHEMA,
        )
        return group_evenly(partial_counts, "bucket").applyInArrow(
            _merge_partial_counts, _FREQUENCY_SCHEMA
        )

    def revisit(self, side_input: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Apply ``func`` to each deterministically sorted shard and its ``side_input`` rows."""
        cogrouped = self.rows.cogroup(group_evenly(side_input, "shard"))
        return cogrouped.applyInArrow(
            lambda shard, side_rows: func(_sort_shard(shard), side_rows), schema
        )


def lookup_frequencies(hashes: np.ndarray, frequency_table: pa.Table) -> Frequencies:
    """Look up the frequencies of ``hashes``, which must be the same hashes the shard emitted."""
    frequency_table = frequency_table.sort_by("bucket")
    levels = flatten_bytes(frequency_table["levels"])[0]
    packed_origin_ids = flatten_bytes(frequency_table["homes"])[0].view(np.uint32)
    origin_ids = np.zeros(len(levels), np.uint32)
    if len(packed_origin_ids):
        origin_ids[levels > 0] = packed_origin_ids
    inverse = np.unique(hashes, return_inverse=True)[1]
    return Frequencies(levels[inverse], origin_ids[inverse])


def _sort_shard(shard: pa.Table) -> pa.Table:
    return shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _count_shard_hashes(
    shard_id: pa.Scalar, occurrences: HashOccurrences, num_buckets: int
) -> pa.Table:
    order = np.argsort(occurrences.hashes)
    hashes = occurrences.hashes[order]
    run_starts = np.flatnonzero(run_start_mask(hashes))
    weights = (
        np.ones(len(order), np.uint32)
        if occurrences.weights is None
        else occurrences.weights[order]
    )
    bucket = (
        (hashes[run_starts] >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
    ).astype(int)
    offsets = np.append(np.flatnonzero(run_start_mask(bucket)), len(bucket))
    if occurrences.places is None:
        positions = to_binary_array(np.empty(0, np.uint16), np.zeros_like(offsets))
    else:
        positions = to_binary_array(
            np.minimum.reduceat(occurrences.places[order], run_starts).astype(
                np.uint16
            ),
            offsets,
        )
    return pa.table(
        {
            "shard": pa.repeat(shard_id, len(offsets) - 1),
            "bucket": bucket[offsets[:-1]],
            "hashes": to_binary_array(hashes[run_starts].astype(np.uint32), offsets),
            "counts": to_binary_array(
                np.add.reduceat(weights, run_starts).astype(np.uint32), offsets
            ),
            "places": positions,
        }
    )


def _merge_partial_counts(tallies: pa.Table) -> pa.Table:
    hash_bytes, offsets = flatten_bytes(tallies["hashes"])
    offsets = offsets // 4
    distinct_hashes, inverse = np.unique(
        hash_bytes.view(np.uint32), return_inverse=True
    )
    totals = np.bincount(inverse, flatten_bytes(tallies["counts"])[0].view(np.uint32))
    levels = np.ceil(np.log2(totals)).astype(np.uint8)[inverse]

    positions = flatten_bytes(tallies["places"])[0].view(np.uint16)
    packed_origin_ids = to_binary_array(np.empty(0, np.uint32), np.zeros_like(offsets))
    if len(positions):
        shard_ids = np.repeat(tallies["shard"].to_numpy(), np.diff(offsets))
        first_location = np.full(len(distinct_hashes), np.iinfo(np.int64).max)
        np.minimum.at(first_location, inverse, shard_ids << 16 | positions)
        origin_ids = mix_hashes(
            first_location[inverse[levels > 0]].astype(np.uint64)
        ) >> np.uint64(32)
        packed_origin_ids = to_binary_array(
            origin_ids.astype(np.uint32), lengths_to_offsets(levels > 0)[offsets]
        )
    result = tallies.select(["shard", "bucket"])
    return result.append_column(
        "levels", to_binary_array(levels, offsets)
    ).append_column("homes", packed_origin_ids)
