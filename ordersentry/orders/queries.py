"""Order tables and feature groups, each computed from a directory of Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession

from ordersentry.columns import ORDER_ID, TARGET
from ordersentry.orders import facts, features
from ordersentry.orders.history import (
    CATEGORY,
    CUSTOMER,
    DIMENSIONS,
    HISTORY_KEYS,
    SELLER,
)
from ordersentry.sources.schemas import ITEMS, PAYMENTS, REVIEWS
from ordersentry.sources.shop import Shop


def _load_order_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return features.build_order_columns(
        Shop.from_parquet(spark, data_dir), [ORDER_ID, *columns]
    )


def latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review score, date and message for each order id that has reviews."""
    return facts.aggregate_review_facts(
        Shop.from_parquet(spark, data_dir).table(REVIEWS)
    )


def order_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase year, month, weekday (Monday is 0), hour, and weekend and night flags."""
    return _load_order_columns(spark, data_dir, *features.TIME_FEATURES)


def order_money_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order value, freight ratio, mean item price, and basket and instalment flags."""
    return _load_order_columns(spark, data_dir, *features.MONEY_FEATURES)


def order_logistics_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated delivery days, approval delay (median-imputed) and shipping urgency."""
    columns = (
        "estimated_delivery_days",
        "approval_delay_hours",
        "shipping_limit_days",
        "is_urgent_shipping",
    )
    return _load_order_columns(spark, data_dir, *columns)


def order_location_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main seller, modal seller state, seller location counts and same-state flag."""
    columns = (
        "main_seller_id",
        "seller_state_mode",
        "seller_city_nunique",
        "seller_state_nunique",
        "same_customer_seller_state",
    )
    return _load_order_columns(spark, data_dir, *columns)


def order_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main category, category count and unknown-category flag."""
    return _load_order_columns(
        spark, data_dir, CATEGORY.key, "category_count", "is_unknown_category"
    )


def order_physical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight, volume, photo count and description length of each order's products."""
    return _load_order_columns(spark, data_dir, *facts.PHYSICAL_FACTS)


def order_payment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment type count and the voucher and boleto (bank slip) flags."""
    return _load_order_columns(
        spark, data_dir, "payment_type_count", "has_voucher", "has_boleto"
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's prior order count, problem count and rate per labelled order."""
    return _load_order_columns(spark, data_dir, CUSTOMER.key, *CUSTOMER.columns)


def seller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main seller's prior order count, problem count and rate per labelled order."""
    return _load_order_columns(spark, data_dir, SELLER.key, *SELLER.columns)


def category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main category's prior order count, problem count and rate per labelled order."""
    return _load_order_columns(spark, data_dir, CATEGORY.key, *CATEGORY.columns)


def open_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer, seller and category history for each open order."""
    columns = [
        ORDER_ID,
        TARGET,
        *HISTORY_KEYS,
        *(name for d in DIMENSIONS for name in d.columns),
    ]
    orders = features.build_order_columns(
        Shop.from_parquet(spark, data_dir), columns, include_open=True
    )
    return orders.filter(f"{TARGET} IS NULL").drop(TARGET)


def order_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller's total order count and the risk flags for each labelled order."""
    return _load_order_columns(spark, data_dir, SELLER.all_orders, *features.RISK_FLAGS)


def modeling_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, target and 60 model features of the orders in the modelling window."""
    features_df = features.build_feature_table(
        Shop.from_parquet(spark, data_dir), reused=False
    )
    return features.select_modeling_rows(features_df)
