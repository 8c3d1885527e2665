"""Report queries over a directory of Parquet exports, each computing only the columns it needs."""

from pyspark.sql import DataFrame, SparkSession

from ordersentry.columns import FEATURED_COLUMNS, PURCHASE_TIME, TARGET, feature_columns
from ordersentry.operators.cardinality import classify_columns
from ordersentry.orders.features import build_feature_table, build_order_columns
from ordersentry.orders.history import CATEGORY, CUSTOMER, SELLER
from ordersentry.orders.labels import (
    DELIVERY_OUTCOME,
    build_labelled_orders,
    with_labels,
)
from ordersentry.reports import dashboard, quality
from ordersentry.sources.schemas import ORDERS
from ordersentry.sources.shop import Shop


def _load_orders(
    spark: SparkSession, data_dir: str, *columns: str, reused: bool = False
) -> DataFrame:
    return build_order_columns(
        Shop.from_parquet(spark, data_dir), [TARGET, *columns], reused=reused
    )


def _load_label_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_labels(
        build_labelled_orders(Shop.from_parquet(spark, data_dir), "review_score")
    )


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_orders(
        spark, data_dir, *feature_columns(FEATURED_COLUMNS, "everything"), reused=True
    )


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, unparseable timestamps and duplicate keys in the required source columns."""
    return quality.check_source_quality(Shop.from_parquet(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and distinct order counts at item and order grain, with the reference date."""
    return quality.build_load_audit(Shop.from_parquet(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate cardinality and variable group of every source column."""
    return quality.profile_cardinality(Shop.from_parquet(spark, data_dir))


def approx_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles and outlier limits for the raw monetary and product measures."""
    return quality.estimate_outlier_limits(Shop.from_parquet(spark, data_dir))


def top_risk_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 riskiest categories and customer states with at least 100 orders."""
    return dashboard.build_top_risk_chart(
        _load_orders(spark, data_dir, CATEGORY.key, "customer_state")
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs as a single row."""
    columns = ("customer_state", "freight_ratio", "estimated_delivery_days")
    return dashboard.compute_headline_metrics(_load_orders(spark, data_dir, *columns))


def top_risky_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten riskiest categories, customer states and sellers."""
    return dashboard.top_risky_segments(
        _load_orders(spark, data_dir, *dashboard.SEGMENT_FACTS)
    )


def risk_context_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise overall volume, problem rate and the five riskiest segments per dimension."""
    return dashboard.build_risk_briefing(
        _load_orders(spark, data_dir, *dashboard.SEGMENT_FACTS)
    )
