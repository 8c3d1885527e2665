"""Running totals and row numbers over groups of any size.

A plain window sorts each group in one task. Here the rows are instead range-partitioned into
slices of about equal size. A boundary may fall between groups, within a group, or between rows
with the same timestamp. Each slice runs its own window, and the few groups that span a boundary
are offset by the subtotals of their other slices. Results are exact for any choice of boundaries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersentry.functions.sql import aggregate, with_columns, alias_expressions
from ordersentry.sources.storage import materialize

PLAIN_WINDOW_ROWS = 100_000
SLICE_ROWS = 10_000
MAX_SLICES = 16_384
_SAMPLED_ROWS_PER_SLICE = 16


def fits_plain_window(rows: int | None) -> bool:
    """Return whether the row count is known and small enough for a plain window."""
    return rows is not None and rows <= PLAIN_WINDOW_ROWS


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    preceding: Mapping[str, str],
    overall: Mapping[str, str] | None = None,
    at_most: int | None = None,
    stored: bool = False,
) -> DataFrame:
    """Add per-group running totals that exclude the current row, and overall group totals.

    Rows are grouped by the ``keys`` columns; null is treated as a regular key. ``order_by`` lists
    sort expressions, ascending with nulls first, that must be unique within a group.
    ``preceding`` and ``overall`` map new column names to the integer expressions to sum.

    ``at_most`` is a known upper bound on the row count, which lets small inputs skip slicing.
    Large inputs are read three times, so they are materialized unless already ``stored``.
    """
    overall = overall or {}
    if not fits_plain_window(at_most):
        df = df if stored else materialize(df)
        at_most = df.count()
    if fits_plain_window(at_most):
        return with_columns(df, _window_sum_exprs(keys, order_by, preceding, overall))
    return _compute_totals_by_slice(df, at_most, keys, order_by, preceding, overall)


def with_row_number(
    df: DataFrame, name: str, order_by: Sequence[str], at_most: int | None = None
) -> DataFrame:
    """Add consecutive row numbers starting at 1. See ``with_running_totals`` for the arguments."""
    numbered = with_running_totals(df, [], order_by, {name: "1"}, at_most=at_most)
    return with_columns(numbered, {name: f"{name} + 1"})


def _compute_totals_by_slice(
    df: DataFrame,
    rows: int,
    keys: Sequence[str],
    order_by: Sequence[str],
    preceding: Mapping[str, str],
    overall: Mapping[str, str],
) -> DataFrame:
    key_fields = {f"_key{index}": key for index, key in enumerate(keys)}
    order_fields = {f"_order{index}": field for index, field in enumerate(order_by)}
    sort_key = f"struct({', '.join(alias_expressions(key_fields | order_fields))})"
    num_slices = min(math.ceil(rows / SLICE_ROWS), MAX_SLICES)
    boundaries = _sample_slice_boundaries(df, sort_key, rows, num_slices)

    # Only groups containing a boundary can span slices. Each boundary adds at most two subtotal
    # rows, so MAX_SLICES bounds the size of both broadcasts.
    same_group = [F.expr(f"{key} <=> {field}") for field, key in key_fields.items()]
    spanning_df = df
    if keys:
        spanning_df = df.join(
            F.broadcast(boundaries.selectExpr("inline(cuts)")), same_group, "left_semi"
        )
    sums = {**preceding, **overall}
    subtotals = aggregate(
        _with_slice(spanning_df, sort_key, boundaries, num_slices).groupBy(
            *keys, "_slice"
        ),
        {name: f"coalesce(sum({expr}), 0)" for name, expr in sums.items()},
    )
    offset_exprs = _window_sum_exprs(
        keys, ["_slice"], {n: n for n in preceding}, {n: n for n in overall}
    )
    offset_exprs |= {name: f"{offset_exprs[name]} - {name}" for name in overall}
    offsets = subtotals.selectExpr(
        "_slice AS _carried_to",
        *alias_expressions(key_fields),
        *alias_expressions(
            {f"_carried_{name}": expr for name, expr in offset_exprs.items()}
        ),
    )

    slice_sum_exprs = _window_sum_exprs([*keys, "_slice"], order_by, preceding, overall)
    slice_totals = with_columns(
        _with_slice(df, sort_key, boundaries, num_slices), slice_sum_exprs
    )
    joined = slice_totals.join(
        F.broadcast(offsets), [F.expr("_slice = _carried_to"), *same_group], "left"
    )
    total_exprs = {name: f"{name} + coalesce(_carried_{name}, 0)" for name in sums}
    return with_columns(joined, total_exprs).drop("_slice", *offsets.columns)


def _sample_slice_boundaries(
    df: DataFrame, place: str, rows: int, num_slices: int
) -> DataFrame:
    """Materialize one row of sorted boundaries, ``cuts``, evenly spaced in a fixed-size sample."""
    stride = min(_SAMPLED_ROWS_PER_SLICE, SLICE_ROWS)
    sample = df.sample(min(1.0, stride * num_slices / rows), seed=1)
    boundaries = (
        f"filter(sort_array(collect_list({place})), (cut, i) -> (i + 1) % {stride} = 0)"
    )
    return materialize(
        aggregate(sample, {"cuts": f"slice({boundaries}, 1, {num_slices - 1})"})
    )


def _with_slice(
    df: DataFrame, place: str, cuts: DataFrame, num_slices: int
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before each row's sort key, ``place``.

    Uses a binary search unrolled into one projection per step, so it stays in generated code.
    """
    search_df = with_columns(df, {"_place": place, "_passed": "0"})
    for power in reversed(range((num_slices - 1).bit_length())):
        step = 1 << power
        boundary_reached = F.get(
            cuts.scalar(), F.expr(f"_passed + {step - 1}")
        ) <= F.col("_place")
        search_df = search_df.withColumn(
            "_passed", F.col("_passed") + F.when(boundary_reached, step).otherwise(0)
        )

    # The explode acts as an optimizer barrier. Without it, all the steps would be inlined into
    # one expression that doubles in size with each step.
    return search_df.selectExpr("*", "explode(array(_passed)) AS _slice").drop(
        "_place", "_passed"
    )


def _window_sum_exprs(
    keys: Sequence[str],
    order_by: Sequence[str],
    preceding: Mapping[str, str],
    overall: Mapping[str, str],
) -> dict[str, str]:
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    window = f"{partition_by} ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    frame_ends = [(preceding, "1 PRECEDING"), (overall, "UNBOUNDED FOLLOWING")]
    return {
        name: f"coalesce(sum({expr}) OVER ({window} {frame_end}), 0)"
        for sums, frame_end in frame_ends
        for name, expr in sums.items()
    }
