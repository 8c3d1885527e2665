"""Exact deduplication by sorting the texts and comparing adjacent rows in full.

Spark samples the range partition boundaries and sorts each partition externally. The partition key
holds a text's prefix, its hash and the id, so boundaries stay small however long texts are, and a
large duplicate group spreads over many partitions. Hashes only order the rows; equality is always
checked on all bytes. Runs at a batch boundary are merged afterwards, using one text per run.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersentry.llm.frames import (
    skew_join_groups,
    one_row_per_key,
    or_empty,
    row_key,
    stored,
    materialise_result,
)

_SPLITTER_BYTES = 32
_RUN_SCHEMA = (
    "key struct<id: long, content: long>, text_sha256 string, keep_id long, group_size long, "
    "kept boolean, open_run long, content binary"
)


def fold_case_and_space(text: Column) -> Column:
    """Normalise text by lower-casing it and collapsing and trimming whitespace."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    keep: str = "smallest",
) -> DataFrame:
    """Group the rows whose texts are identical, after applying ``normalise`` if given.

    Returns one row per input row: ``doc_id``, the ``keep_id`` of the retained row (the
    ``"smallest"`` or ``"largest"`` id of the group), ``group_size``, ``kept`` and the
    ``text_sha256`` of the normalised text.

    A null text is treated as empty. Exactly one row per group is kept, even among identical rows,
    and a null id is kept only if the group has no non-null id. Texts are never truncated and other
    columns are ignored. Empty input returns no rows.
    """
    resolved = _resolve_duplicates(docs, normalise, keep)
    return resolved.select(F.col("key.id").alias("doc_id"), *resolved.columns[1:])


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    keep: str = "smallest",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    kept_keys = materialise_result(
        docs.sparkSession,
        lambda: _resolve_duplicates(docs, normalise, keep).filter("kept").select("key"),
    )
    return one_row_per_key(docs, _doc_key(), kept_keys).select("row.*")


def _doc_key() -> Column:
    return row_key("doc_id", "text").cast("struct<id: long, content: long>")


def _resolve_duplicates(
    docs: DataFrame, normalise: Callable | None, keep: str
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError('keep must be "smallest" or "largest"')

    def id_sort_key(id_column: str) -> Column:
        rank = F.col(id_column) if keep == "smallest" else F.bitwise_not(id_column)
        return F.struct(rank.isNull(), rank)

    text = normalise(or_empty("text")) if normalise else F.col("text")
    rows = docs.select(
        _doc_key().alias("key"), or_empty(text).cast("binary").alias("content")
    )
    rows = rows.withColumn("hash", F.xxhash64("content"))
    range_keys = (F.substring("content", 1, _SPLITTER_BYTES), "hash")
    sorted_rows = (
        rows.repartitionByRange(
            *range_keys, id_sort_key("key.id"), F.spark_partition_id()
        )
        .sortWithinPartitions(
            *range_keys, "content", id_sort_key("key.id"), "key.content"
        )
        .withColumn("text_sha256", F.sha2("content", 256))
    )
    runs = stored(sorted_rows.mapInArrow(_group_sorted_runs, _RUN_SCHEMA))

    boundary_runs = runs.filter("content IS NOT NULL")
    canonical = F.min(
        F.struct(id_sort_key("keep_id"), "key.content", "keep_id", "open_run")
    )
    groups = boundary_runs.groupBy("content").agg(
        canonical.alias("best"),
        F.sum("group_size").alias("total"),
        F.count("*").alias("runs"),
    )
    merged_runs = skew_join_groups(
        boundary_runs, stored(groups), "content", "runs", "open_run"
    )
    boundary_rows = runs.join(
        merged_runs.select("open_run", "best", "total"), "open_run"
    ).select(
        "key",
        "best.keep_id",
        F.col("total").alias("group_size"),
        F.expr("kept AND open_run = best.open_run").alias("kept"),
        "text_sha256",
    )
    return (
        runs.filter("open_run IS NULL")
        .select(*boundary_rows.columns)
        .union(boundary_rows)
    )


def _group_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted rows into runs of equal texts, assigning ids to runs that may span batches."""
    row_offset = TaskContext.get().partitionId() << 36
    for batch in filter(len, batches):
        content = batch["content"]
        hashes = batch["hash"].to_numpy()
        differs = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        is_run_start = np.append(True, differs)
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(batch))
        row_run_start = np.repeat(run_starts, run_lengths)
        is_boundary = (hashes == hashes[0]) | (hashes == hashes[-1])
        yield pa.record_batch(
            {
                "key": batch["key"],
                "text_sha256": batch["text_sha256"],
                "keep_id": batch["key"].field("id").take(row_run_start),
                "group_size": np.repeat(run_lengths, run_lengths),
                "kept": is_run_start,
                "open_run": pa.array(row_offset + row_run_start, mask=~is_boundary),
                "content": content.take(
                    pa.array(row_run_start, mask=~(is_boundary & is_run_start))
                ),
            }
        )
        row_offset += len(batch)
