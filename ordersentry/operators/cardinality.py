"""Count distinct values of many columns in one scan and classify columns by cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType

from ordersentry.functions.sql import (
    aggregate,
    posexplode_cells,
    literal_at,
    null_cells,
    quoted,
)

# Distinct count thresholds: numerics below MIN are categorical; strings above MAX are high-cardinality.
MIN_NUMERIC_VALUES = 10
MAX_CATEGORY_VALUES = 20
CATEGORICAL_GROUPS = ("cat", "num_but_cat")

_MERGE_TASKS = 256
_PROBE_ROWS = 1000


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _hash_expr(name: str) -> str:
    return f"IF({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"


def cardinality_profile(df: DataFrame, sketch_bits: int = 8) -> DataFrame:
    """Return the non-null count, distinct count and variable group per string or numeric column.

    A theta sketch keeps the ``2 ** sketch_bits`` smallest hashes of a column. Below that size it
    holds them all and counts exactly, so the groups are exact. Above it, the standard error is
    ``2 ** (-sketch_bits / 2)``. Sketches are merged in two stages to avoid a final-task bottleneck.
    """
    string_cols = get_string_columns(df)
    numeric_cols = get_numeric_columns(df)
    columns = [
        name for name in df.columns if name in string_cols or name in numeric_cols
    ]

    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    unpivoted_df = df.selectExpr(posexplode_cells(map(_hash_expr, columns), "bigint"))
    unpivoted_df = unpivoted_df.unionByName(
        null_cells(df.sparkSession, len(columns), "bigint")
    )
    partial_df = aggregate(
        unpivoted_df.groupBy("slot", F.expr(f"spark_partition_id() % {_MERGE_TASKS}")),
        {"n": "count(value)", "sketch": f"theta_sketch_agg(value, {sketch_bits})"},
    )
    count_exprs = {
        "value_count": "sum(n)",
        "distinct_estimate": f"theta_sketch_estimate(theta_union_agg(sketch, {sketch_bits}))",
    }
    is_string = literal_at((name in string_cols for name in columns), "slot", "boolean")
    string_group = (
        f"IF(distinct_estimate > {MAX_CATEGORY_VALUES}, 'cat_but_car', 'cat')"
    )
    numeric_group = (
        f"IF(distinct_estimate < {MIN_NUMERIC_VALUES}, 'num_but_cat', 'num')"
    )
    return aggregate(partial_df.groupBy("slot"), count_exprs).selectExpr(
        f"{literal_at(columns, 'slot')} AS column_name",
        *count_exprs,
        f"IF({is_string}, {string_group}, {numeric_group}) AS variable_group",
    )


def classify_columns(df: DataFrame) -> dict[str, str]:
    """Return the exact variable group of every string or numeric column, in column order.

    Columns whose first rows already exceed the categorical threshold skip the full scan. The rest
    are counted over all rows, using bitmaps for small integers and sketches otherwise.
    """
    string_cols = get_string_columns(df)
    numeric_cols = get_numeric_columns(df)
    columns = [
        name for name in df.columns if name in string_cols or name in numeric_cols
    ]
    groups = {name: "cat_but_car" if name in string_cols else "num" for name in columns}
    probe_rows = df.selectExpr(f"array({', '.join(map(_hash_expr, columns))})").take(
        _PROBE_ROWS
    )
    candidate_cols = [
        name
        for index, name in enumerate(columns)
        if len({hashes[index] for (hashes,) in probe_rows} - {None})
        <= (MAX_CATEGORY_VALUES if name in string_cols else MIN_NUMERIC_VALUES - 1)
    ]
    distinct_counts = _count_distinct_small_ints(df, candidate_cols)
    groups |= {
        name: "num_but_cat"
        for name, n in distinct_counts.items()
        if n < MIN_NUMERIC_VALUES
    }
    if remaining_cols := [
        quoted(name) for name in candidate_cols if name not in distinct_counts
    ]:
        profile_df = cardinality_profile(df.select(*remaining_cols)).select(
            "column_name", "variable_group"
        )
        groups |= dict(map(tuple, profile_df.collect()))
    return groups


def _count_distinct_small_ints(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return distinct counts for the columns that contain only integers from 0 to 63."""
    count_exprs = {
        name: f"IF(bit_or({quoted(name)}) NOT BETWEEN 0 AND 63, NULL, "
        f"coalesce(bit_count(bit_or(shiftleft(1L, int({quoted(name)} & 63)))), 0))"
        for name in columns
        if isinstance(df.schema[name].dataType, IntegralType)
    }
    counts_row = aggregate(df, count_exprs).first() if count_exprs else ()
    return {
        name: count for name, count in zip(count_exprs, counts_row) if count is not None
    }


def get_columns_in_groups(
    column_groups: dict[str, str], selected_groups: Sequence[str]
) -> list[str]:
    """Return the columns whose variable group is in ``selected_groups``."""
    return [name for name, group in column_groups.items() if group in selected_groups]
