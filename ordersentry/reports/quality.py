"""Data-quality checks for the source tables and the joins that load them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ordersentry.functions.sql import (
    aggregate,
    explode_rows,
    literal,
    quoted,
    union_all,
)
from ordersentry.functions.times import parse_time, time_literal
from ordersentry.operators.cardinality import (
    cardinality_profile,
    get_numeric_columns,
    get_string_columns,
)
from ordersentry.orders import grains
from ordersentry.reports.profile import outlier_limits
from ordersentry.session import map_concurrently
from ordersentry.sources.schemas import (
    SOURCE_TABLES,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TIMESTAMP_TYPE,
    SourceTable,
)
from ordersentry.sources.shop import Shop

_NULL_COUNT_LITERAL = "CAST(NULL AS BIGINT)"

# 2 ** 14 hashes per column give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
QUANTILE_RANK_ERROR = 0.0005


def _union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        report_df.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, report_df in reports.items()
    )


def _check_table_quality(df: DataFrame, source: SourceTable) -> DataFrame:
    key, *non_key_cols = source.required
    string_cols = get_string_columns(df)
    agg_exprs = {"row_count": "count(*)"}
    report_rows = []
    for column in non_key_cols:
        unparseable_count = (
            f"count({column}) - count({parse_time(column)})"
            if column in string_cols
            else "0L"
        )
        agg_exprs[f"null_{column}"] = f"count(*) - count({column})"
        agg_exprs[f"bad_{column}"] = (
            unparseable_count
            if source.types[column] == TIMESTAMP_TYPE
            else _NULL_COUNT_LITERAL
        )
        report_rows.append(
            {
                "column_name": literal(column),
                "row_count": "row_count",
                "null_count": f"null_{column}",
                "bad_time_count": f"bad_{column}",
                "repeated_key_count": _NULL_COUNT_LITERAL,
            }
        )

    # Check the key separately so that only the key column is shuffled.
    key_stats_df = aggregate(
        aggregate(df.groupBy(key), {"n": "count(*)"}),
        {
            "column_name": literal(key),
            "row_count": "coalesce(sum(n), 0)",
            "null_count": f"coalesce(sum(IF({key} IS NULL, n, 0)), 0)",
            "bad_time_count": _NULL_COUNT_LITERAL,
            "repeated_key_count": f"coalesce(sum(IF({key} IS NULL, 0, n - 1)), 0)",
        },
    )
    return key_stats_df.unionByName(
        aggregate(df, agg_exprs).selectExpr(explode_rows(report_rows))
    )


def check_source_quality(shop: Shop) -> DataFrame:
    """Count nulls, unparseable timestamps and duplicate keys in the required source columns."""
    shop.validate()
    return _union_table_reports(
        {
            source.name: _check_table_quality(shop.raw(source), source)
            for source in SOURCE_TABLES
        }
    )


def build_load_audit(shop: Shop) -> DataFrame:
    """Report row and distinct order counts at item and order grain, plus the reference date.

    Comparing the two counts reveals join fan-out.
    """
    reference_date = grains.reference_date(shop.validate().table(ORDERS))
    tables = {
        "item_level": grains.item_level(shop),
        "order_level": grains.order_level(shop),
    }
    counts_df = _union_table_reports(
        {name: grains.grain_counts(df) for name, df in tables.items()}
    )
    return counts_df.selectExpr(
        "*", f"{time_literal(reference_date.isoformat())} AS reference_date"
    )


def profile_column_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row count, null count and total string length per column for source reconciliation."""

    def profile_table(df: DataFrame) -> DataFrame:
        string_cols = get_string_columns(df)
        agg_exprs = {"row_count": "count(*)"}
        report_rows = []
        for index, column in enumerate(df.columns):
            length_expr = f"coalesce(sum(length({quoted(column)})), 0)"
            agg_exprs[f"nulls{index}"] = f"count(*) - count({quoted(column)})"
            agg_exprs[f"length{index}"] = (
                length_expr if column in string_cols else _NULL_COUNT_LITERAL
            )
            report_rows.append(
                {
                    "column_name": literal(column),
                    "row_count": "row_count",
                    "null_count": f"nulls{index}",
                    "total_length": f"length{index}",
                }
            )
        return aggregate(df, agg_exprs).selectExpr(explode_rows(report_rows))

    return _union_table_reports(
        {name: profile_table(df) for name, df in tables.items()}
    )


def profile_cardinality(shop: Shop) -> DataFrame:
    """Compute each source column's approximate cardinality and exact variable group in one scan."""
    shop.validate()
    return _union_table_reports(
        {
            source.name: cardinality_profile(shop.raw(source), DISTINCT_SKETCH_BITS)
            for source in SOURCE_TABLES
        }
    )


def estimate_outlier_limits(shop: Shop) -> DataFrame:
    """Estimate quantiles and outlier limits for the raw monetary and product measures."""

    def estimate_table_limits(source: SourceTable) -> DataFrame:
        df = shop.table(source)
        return outlier_limits(df, get_numeric_columns(df), QUANTILE_RANK_ERROR)

    return union_all(
        map_concurrently(shop.spark, estimate_table_limits, (ITEMS, PAYMENTS, PRODUCTS))
    ).select(
        "variable",
        "value_count",
        "q05",
        "q50",
        "q95",
        "low_limit",
        "up_limit",
        "outlier_count",
    )
