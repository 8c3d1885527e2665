"""Column names and column groups shared across pipeline stages."""

ORDER_ID = "order_id"
TARGET = "problematic_order"
PURCHASE_TIME = "order_purchase_timestamp"

# Columns of the featured table: one row per labelled order, with no post-order features.
FEATURED_COLUMNS = (
    "order_id",
    "customer_id",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_estimated_delivery_date",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
    "item_count",
    "product_count",
    "seller_count",
    "total_price",
    "total_freight_value",
    "payment_type",
    "payment_installments_max",
    "payment_count",
    "total_payment_value",
    "problematic_order",
    "customer_historical_problematic",
    "customer_historical_orders",
    "customer_historical_problem_rate",
    "purchase_year",
    "purchase_month",
    "purchase_dayofweek",
    "purchase_hour",
    "is_weekend",
    "is_night_order",
    "order_total_value",
    "freight_ratio",
    "avg_item_price",
    "is_multi_item_order",
    "is_multi_seller_order",
    "is_installment_payment",
    "estimated_delivery_days",
    "approval_delay_hours",
    "main_seller_id",
    "seller_state_mode",
    "seller_city_nunique",
    "seller_state_nunique",
    "same_customer_seller_state",
    "main_product_category",
    "category_count",
    "is_unknown_category",
    "total_product_weight_g",
    "avg_product_weight_g",
    "max_product_weight_g",
    "total_product_volume_cm3",
    "avg_product_volume_cm3",
    "max_product_volume_cm3",
    "avg_product_photos_qty",
    "avg_product_description_length",
    "seller_historical_problem_count",
    "seller_historical_order_count",
    "seller_historical_problem_rate",
    "category_historical_problem_count",
    "category_historical_order_count",
    "category_historical_problem_rate",
    "seller_total_order_count",
    "is_first_order",
    "is_high_risk_seller",
    "is_high_risk_category",
    "is_new_seller",
    "heavy_multiitem_order",
    "risky_long_delivery",
    "payment_type_count",
    "has_voucher",
    "has_boleto",
    "shipping_limit_days",
    "is_urgent_shipping",
)

ID_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "main_seller_id",
    "product_id",
)

TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_estimated_delivery_date",
    "shipping_limit_date",
)

# Known only after fulfilment, or part of the label. Using these as features causes target leakage.
POST_ORDER_COLUMNS = (
    "order_status",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "review_score",
    "review_creation_date",
    "review_comment_title",
    "review_comment_message",
    "review_missing",
    "delivery_delay_days",
    "is_undelivered",
    "label_low_review",
    "label_very_low_review",
    "label_delivery_delay",
    "label_severe_delivery_delay",
    "label_problematic_status",
    "risk_score",
)

# Columns each feature set excludes in addition to the target, ID, timestamp and post-order columns.
FEATURE_SETS = {
    "standard": ("customer_city", "purchase_month"),
    "rates_only": (
        "customer_city",
        "customer_zip_code_prefix",
        "customer_historical_problematic",
        "customer_historical_orders",
        "seller_historical_problem_count",
        "seller_historical_order_count",
        "category_historical_problem_count",
        "category_historical_order_count",
    ),
    "everything": (),
}

TEXT_FEATURES = (
    "payment_type",
    "main_product_category",
    "customer_state",
    "seller_state_mode",
)


def feature_columns(columns, feature_set: str = "standard") -> list[str]:
    """Return the ``columns`` allowed by the feature set, preserving their order."""
    excluded = {
        TARGET,
        *ID_COLUMNS,
        *TIME_COLUMNS,
        *POST_ORDER_COLUMNS,
        *FEATURE_SETS[feature_set],
    }
    return [name for name in columns if name not in excluded]


MODEL_FEATURES = tuple(feature_columns(FEATURED_COLUMNS))

# Numeric category codes and flags. Excluding these and the text features leaves 37 quantitative ones.
_ENCODED_FEATURES = (
    "purchase_year",
    "purchase_dayofweek",
    "payment_type_count",
    "same_customer_seller_state",
    "heavy_multiitem_order",
    "risky_long_delivery",
    *(name for name in MODEL_FEATURES if name.startswith(("is_", "has_"))),
)
QUANTITATIVE_FEATURES = tuple(
    name for name in MODEL_FEATURES if name not in (*TEXT_FEATURES, *_ENCODED_FEATURES)
)
