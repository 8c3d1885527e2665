"""Compute exact per-host key totals and return them to each of the host's partitions.

A partition emits pre-aggregated counts of its 64-bit keys as one packed array per bucket. Each
bucket sums the partial counts and returns the totals in the same order. A host has as many buckets
as partitions, so a bucket is about as large as a partition. Unlike in ``census``, keys are not
truncated and totals are not rounded.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from ordersentry.llm.batches import run_start_mask, flatten_bytes, to_binary_array

PARTIAL_COUNT_SCHEMA = "host string, part long, bucket long, keys binary, counts binary"
TOTALS_SCHEMA = "host string, part long, bucket long, totals binary"


def assign_buckets(partition: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Return each key's aggregation bucket within the partition's host."""
    num_buckets = np.uint64(partition["parts"][0].as_py())
    return (
        (keys.view(np.uint64) >> np.uint64(32)) * num_buckets >> np.uint64(32)
    ).astype(int)


def build_partial_counts(
    partition: pa.Table, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Sum the counts by key for one partition with ``host``, ``part`` and ``parts`` columns."""
    order = np.argsort(keys.view(np.uint64))
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    keys = keys[order[run_starts]].view(np.uint64)
    counts = np.add.reduceat(counts[order], run_starts)
    bucket = assign_buckets(partition, keys)
    offsets = np.append(np.flatnonzero(run_start_mask(bucket)), len(bucket))
    return pa.table(
        {
            **{
                name: pa.repeat(partition[name][0], len(offsets) - 1)
                for name in ("host", "part")
            },
            "bucket": bucket[offsets[:-1]],
            "keys": to_binary_array(keys, offsets),
            "counts": to_binary_array(counts.astype(np.uint32), offsets),
        }
    )


def lookup_totals(keys: np.ndarray, totals_table: pa.Table) -> np.ndarray:
    """Look up host totals for the same keys a partition emitted, in any order, repeats allowed."""
    buffer, offsets = flatten_bytes(totals_table.sort_by("bucket")["totals"])
    totals = [
        buffer[start + 1 : end].view(f"u{buffer[start]}")
        for start, end in pairwise(offsets)
    ]
    totals = np.concatenate([np.empty(0, np.uint8), *totals]).astype(np.int64)
    return totals[np.unique(keys.view(np.uint64), return_inverse=True)[1]]


def merge_partial_counts(partial_counts: pa.Table) -> pa.Table:
    """Sum the partial counts of one ``host`` and ``bucket``, to be read by ``lookup_totals``."""
    key_bytes, offsets = flatten_bytes(partial_counts["keys"])
    inverse = np.unique(key_bytes.view(np.uint64), return_inverse=True)[1]
    sums = np.bincount(
        inverse, flatten_bytes(partial_counts["counts"])[0].view(np.uint32)
    ).astype(np.int64)
    # Nearly all totals are small, so downcast each array and prefix it with its item size in bytes.
    partition_totals = (
        sums[inverse[start:end]] for start, end in pairwise(offsets // 8)
    )
    downcast = (
        totals.astype(np.min_scalar_type(totals.max())) for totals in partition_totals
    )
    encoded = pa.array(
        [bytes([totals.itemsize]) + totals.tobytes() for totals in downcast],
        pa.binary(),
    )
    return partial_counts.select(["host", "part", "bucket"]).append_column(
        "totals", encoded
    )
