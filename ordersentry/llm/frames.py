"""DataFrame utilities shared by the corpus operators."""

import math
import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ordersentry.sources.storage import materialize_result

BROADCAST_BYTES = 16 << 20
_ROW_OVERHEAD_BYTES = 64
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def or_empty(column: str | Column) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(column, F.lit(""))


def ascii_lower(text: str | Column) -> Column:
    """Lower-case only A to Z, so that results do not depend on the Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(id_column: str, *content: str) -> Column:
    """Build a non-null join key that distinguishes different rows with the same id."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(*content).alias("content"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_evenly(rows: DataFrame, group_column: str) -> GroupedData:
    """Group by a column of consecutive integers, assigning groups to partitions round-robin.

    Hash partitioning so few large groups would leave a third of the tasks idle and overload others.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    with_partition_id = rows.withColumn(
        "task", F.pmod(group_column, num_partitions).cast("int")
    )
    return with_partition_id.repartitionById(num_partitions, "task").groupBy(
        "task", group_column
    )


def group_count(spark: SparkSession, total_bytes: int, group_bytes: int) -> int:
    """Return a multiple of the partition count such that groups average at most ``group_bytes``."""
    num_partitions = shuffle_partitions(spark)
    return num_partitions * max(
        math.ceil(total_bytes / (num_partitions * group_bytes)), 1
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialise_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``build`` to shared storage, and delete its scratch and shuffle files.

    Peak disk usage is then that of a job's largest step, not the sum of its steps.
    """
    with _shuffle_cleanup(spark):
        return materialize_result(spark, build, "snappy")


def stored(df: DataFrame) -> DataFrame:
    """Materialise an existing DataFrame with ``materialise_result``."""
    return materialise_result(df.sparkSession, lambda: df)


def estimated_broadcast_bytes() -> Column:
    """Return an aggregate that estimates the memory needed to broadcast the rows."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def skew_join_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    weight_column: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's columns, handling skewed keys.

    ``groups`` is materialised and has one row per ``key``, with ``weight_column`` proportional to
    the group's row count. It is broadcast if its estimated size is at most ``BROADCAST_BYTES``.
    Otherwise each group that would fill over a quarter of a partition is salted by the column
    ``salt_by``. There are at most four such hot keys per partition, which bounds their broadcast.
    """
    size_bytes, total_weight = groups.agg(
        estimated_broadcast_bytes(), F.sum(weight_column)
    ).first()
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(groups), key, how)

    skew_threshold = max(total_weight / (4 * shuffle_partitions(rows.sparkSession)), 1)
    num_salts = F.greatest(F.ceil(F.col(weight_column) / skew_threshold), F.lit(1))
    hot_keys = groups.select(key, num_salts.alias("_salts")).filter("_salts > 1")
    salt = F.pmod(F.xxhash64(salt_by), F.coalesce("_salts", F.lit(1)))
    salted_rows = rows.join(F.broadcast(hot_keys), key, "left").withColumn(
        "_salt", salt
    )
    replicated_groups = groups.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_groups, [key, "_salt"], how).drop(
        "_salt", "_salts"
    )


def with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return ``key`` and the input columns, nested in a ``row`` struct to avoid name collisions."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def one_row_per_key(docs: DataFrame, key: Column, chosen: DataFrame) -> DataFrame:
    """Join one ``row`` of ``docs`` to each row of ``chosen``, which must be unique on ``key``."""
    return with_key(docs, key).join(chosen, "key").dropDuplicates(["key"])
