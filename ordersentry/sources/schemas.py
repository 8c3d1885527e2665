"""Schemas of the tables exported by the shop and its risk service."""

from dataclasses import dataclass

TIMESTAMP_TYPE = "timestamp_ntz"


@dataclass(frozen=True)
class SourceTable:
    """Schema of a shop source table. The first column is the key; timestamps arrive as strings."""

    name: str
    types: dict[str, str]
    optional: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.types))

    @property
    def required(self) -> list[str]:
        return [column for column in self.types if column not in self.optional]

    @property
    def raw_schema(self) -> str:
        """The DDL schema as exported, before timestamps are parsed."""
        return ", ".join(
            f"{column} {'string' if dtype == TIMESTAMP_TYPE else dtype}"
            for column, dtype in self.types.items()
        )


ORDERS = SourceTable(
    "shop_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": TIMESTAMP_TYPE,
        "order_approved_at": TIMESTAMP_TYPE,
        "order_delivered_carrier_date": TIMESTAMP_TYPE,
        "order_delivered_customer_date": TIMESTAMP_TYPE,
        "order_estimated_delivery_date": TIMESTAMP_TYPE,
    },
)
ITEMS = SourceTable(
    "order_items",
    {
        "order_id": "string",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": TIMESTAMP_TYPE,
        "price": "double",
        "freight_value": "double",
    },
    optional=("shipping_limit_date",),
)
PAYMENTS = SourceTable(
    "order_payments",
    {
        "order_id": "string",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
)
REVIEWS = SourceTable(
    "order_reviews",
    {
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": TIMESTAMP_TYPE,
        "review_answer_timestamp": TIMESTAMP_TYPE,
    },
    optional=(
        "review_comment_title",
        "review_comment_message",
        "review_answer_timestamp",
    ),
)
CUSTOMERS = SourceTable(
    "shop_customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "int",
        "customer_city": "string",
        "customer_state": "string",
    },
    optional=("customer_zip_code_prefix",),
)

# The misspelling "lenght" matches the source column name.
PRODUCT_MEASURES = (
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
PRODUCTS = SourceTable(
    "shop_products",
    {
        "product_id": "string",
        "product_category_name": "string",
        **dict.fromkeys(PRODUCT_MEASURES, "double"),
    },
    optional=PRODUCT_MEASURES,
)
SELLERS = SourceTable(
    "shop_sellers",
    {"seller_id": "string", "seller_city": "string", "seller_state": "string"},
)

SOURCE_TABLES = (ORDERS, ITEMS, PAYMENTS, REVIEWS, CUSTOMERS, PRODUCTS, SELLERS)

REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, request_body string"
PREDICTION_LOG_SCHEMA = (
    "log_id bigint, order_id string, model_version string, input_data string, "
    "risk_probability double, prediction int, created_at timestamp_ntz"
)
