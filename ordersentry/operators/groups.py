"""Per-key aggregations, lookups and one-to-many joins that handle skewed keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersentry.functions.sql import aggregate, with_columns
from ordersentry.sources.storage import BucketSpec, repartition_by_buckets, materialize

# Groups up to about this many rows may be handled by a single task.
LARGE_GROUP_ROWS = 20_000
_SAMPLED_ROWS_AT_LIMIT = 50


def has_large_group(df: DataFrame, key: str) -> bool:
    """Return whether any key has more than about ``LARGE_GROUP_ROWS`` rows.

    Uses a sample of the key column, so almost nothing is shuffled. A group of three times
    the limit is missed with a probability below 1e-20. The result is only used to choose
    between plans that produce the same rows.
    """
    sampled_keys, threshold = _sample_keys(df, key)
    return (
        not sampled_keys.groupBy(key).count().filter(f"count > {threshold}").isEmpty()
    )


def _sample_keys(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return a key sample and the expected sample count of a key with ``LARGE_GROUP_ROWS`` rows."""
    threshold = min(_SAMPLED_ROWS_AT_LIMIT, LARGE_GROUP_ROWS)
    return df.select(key).sample(threshold / LARGE_GROUP_ROWS, seed=1), threshold


def aggregate_by_key(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, str],
    distinct_counts: Mapping[str, str],
    modes: Mapping[str, str],
    probe: DataFrame | None = None,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Return one row per non-null key with aggregates, distinct counts and modes.

    ``aggregates`` maps output names to aggregate expressions; ``distinct_counts`` and ``modes``
    map them to string columns. Nulls are ignored, and tied modes resolve to the smallest value.

    If all groups are small, a single shuffle is enough. Otherwise rows are pre-aggregated by key
    and value, which distributes a skewed group across tasks. ``probe`` is a cheaper DataFrame
    with the same keys, such as ``df`` before its lookup joins, used to detect skew.
    Small groups are aggregated within ``buckets``, if given.
    """
    if not distinct_counts and not modes:
        return aggregate(df.groupBy(key), aggregates)
    if not aggregates and len({*distinct_counts.values(), *modes.values()}) == 1:
        return _aggregate_from_value_counts(df, key, distinct_counts, modes)
    if not has_large_group(df if probe is None else probe, key):
        list_aggs = {
            name: _distinct_count_expr(column)
            for name, column in distinct_counts.items()
        }
        list_aggs |= {name: _mode_expr(column) for name, column in modes.items()}
        # Shuffle raw rows: partially aggregated lists cost more and barely reduce the row count.
        partitioned_df = (
            repartition_by_buckets(df, buckets) if buckets else df.repartition(key)
        )
        return aggregate(partitioned_df.groupBy(key), {**aggregates, **list_aggs})
    stats_df = _aggregate_from_value_counts(df, key, distinct_counts, modes)
    return (
        aggregate(df.groupBy(key), aggregates).join(stats_df, key)
        if aggregates
        else stats_df
    )


def _distinct_count_expr(column: str) -> str:
    return f"bigint(size(array_distinct(collect_list({column}))))"


def _mode_expr(column: str) -> str:
    """Build a ``mode`` equivalent that shares its list with ``_distinct_count_expr`` for speed."""
    values = f"collect_list({column})"
    run_length = "IF(value <=> seen.last, seen.run + 1, 1)"
    most_frequent = (
        f"aggregate(sort_array({values}), "
        "struct(string(NULL) AS last, 0 AS run, string(NULL) AS best, 0 AS longest), "
        f"(seen, value) -> struct(value AS last, {run_length} AS run, "
        f"IF({run_length} > seen.longest, value, seen.best) AS best, "
        f"greatest({run_length}, seen.longest) AS longest)).best"
    )
    return f"IF(array_min({values}) <> array_max({values}), {most_frequent}, array_min({values}))"


def _aggregate_from_value_counts(
    df: DataFrame,
    key: str,
    distinct_counts: Mapping[str, str],
    modes: Mapping[str, str],
) -> DataFrame:
    columns = list(dict.fromkeys([*distinct_counts.values(), *modes.values()]))
    values = df.selectExpr(
        key, f"posexplode(array({', '.join(columns)})) AS (_column, _value)"
    )
    value_counts = aggregate(
        values.groupBy(key, "_column", "_value"), {"_rows": "count(*)"}
    )

    def is_value_of(column: str) -> str:
        return f"_column = {columns.index(column)} AND _value IS NOT NULL"

    aggs = {
        name: f"count_if({is_value_of(column)})"
        for name, column in distinct_counts.items()
    }
    aggs |= {
        name: f"min(IF({is_value_of(column)}, _standing, NULL))._value"
        for name, column in modes.items()
    }
    counts_with_sort_key = with_columns(
        value_counts, {"_standing": "struct(-_rows, _value)"}
    )
    return aggregate(counts_with_sort_key.groupBy(key), aggs)


def bucketed_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, buckets: BucketSpec | None
) -> DataFrame:
    """Left-join a lookup table unique by ``key``, using a shuffle hash join if given ``buckets``.

    This avoids sorting either side, but each bucket of ``lookup_df`` must fit in a task's memory.
    """
    lookup_df = (
        repartition_by_buckets(lookup_df, buckets).hint("shuffle_hash")
        if buckets
        else lookup_df
    )
    return repartition_by_buckets(rows, buckets).join(lookup_df, key, "left")


def join_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    probe: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Left-join parents, unique by ``key``, to their children (one-to-many).

    Adaptive query execution cannot split a skewed right side of a left join. If the children
    are skewed, this uses an inner join, which can be split, and unions the unmatched parents.
    See ``aggregate_by_key`` for ``probe``. Set ``stored`` if ``parents`` is already materialized.
    """
    child_keys = (children if probe is None else probe).select(key)
    if not has_large_group(child_keys, key):
        return parents.join(children, key, "left")

    # A skewed join is only split if no upstream or downstream operator shares its partitioning.
    parents = parents if stored else materialize(parents)
    unmatched_parents = materialize(
        parents.join(child_keys.distinct(), key, "left_anti")
    )
    return parents.join(children, key).unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, probe: DataFrame | None = None
) -> DataFrame:
    """Left-join a lookup table, falling back to ``salted_join`` if Spark will not broadcast it."""
    if is_broadcastable(lookup_df):
        return rows.join(lookup_df, key, "left")
    return salted_join(rows, lookup_df, key, "left", probe)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``rows`` (including null) across tasks.

    The salt is derived from the source partition ID, so it separates even identical rows and is
    stable across task retries. Matching rows in ``lookup_df`` are replicated for every salt.
    See ``aggregate_by_key`` for ``probe``.
    """
    hot_keys = _find_hot_keys(rows if probe is None else probe, key)
    if hot_keys.isEmpty():
        return rows.join(lookup_df, key, how)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        flagged_df = df.join(F.broadcast(hot_keys), F.expr(f"{key} <=> _hot"), "left")
        return flagged_df.selectExpr("* EXCEPT (_hot, _salts)", f"{salt_expr} AS _salt")

    salted_df = add_salt(rows, "spark_partition_id() % coalesce(_salts, 1)")
    replicated_df = add_salt(lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Find keys of large groups exceeding a quarter of a partition, with one salt per quarter.

    There are at most four hot keys per shuffle partition, which bounds the broadcast size.
    """
    sampled_keys, threshold = _sample_keys(df, key)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    samples_per_salt = max(threshold, -(-sampled_keys.count() // (4 * num_partitions)))
    hot_keys = sampled_keys.groupBy(key).count().filter(f"count > {samples_per_salt}")
    return materialize(
        hot_keys.selectExpr(
            f"{key} AS _hot", f"int(ceil(count / {samples_per_salt})) AS _salts"
        )
    )
