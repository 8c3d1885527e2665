"""Builders for small shop test datasets. All IDs, locations and text are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from ordersentry import Shop
from ordersentry.sources.schemas import (
    SOURCE_TABLES,
    PREDICTION_LOG_SCHEMA,
    PRODUCT_MEASURES,
    REQUEST_SCHEMA,
)

SCHEMAS = {
    **{source.name: source.raw_schema for source in SOURCE_TABLES},
    "score_requests": REQUEST_SCHEMA,
    "prediction_logs": PREDICTION_LOG_SCHEMA,
    "model_scores": (
        "example_id bigint, model_name string, dataset string, fold int, y_true int, y_proba double"
    ),
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

Tables = dict[str, list[dict]]


def to_arrow(name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to Arrow using the named table's schema. Missing columns are null."""
    fields = (field.split() for field in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((col, _ARROW_TYPES[dtype]) for col, dtype in fields)
    )


def make_shop(spark: SparkSession, **tables: list[dict]) -> Shop:
    """Create a Shop from the given rows. Omitted tables are empty."""
    return Shop(
        spark, lambda name: spark.createDataFrame(to_arrow(name, tables.get(name, [])))
    )


def write_tables(output_dir: Path, tables: Tables) -> str:
    """Write all ten tables as Parquet and return the output directory."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables(size: int = 450) -> Tables:
    """Generate tables with nulls, malformed values, ties, duplicates and skewed join keys.

    Each skewed key has one hot value that accounts for about a third of the rows.
    """
    rng = random.Random(7)

    def choose_skewed(hot_value, *others):
        return hot_value if rng.random() < 1 / 3 else rng.choice(others)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def make_skewed_key(prefix: str, count: int) -> str:
        return f"{prefix}{choose_skewed(0, *range(count + 2))}"

    def make_datetime() -> datetime:
        return datetime(2016, 11, 1) + timedelta(seconds=rng.randrange(700 * 86400))

    def make_raw_timestamp(base_time: datetime | None = None) -> str | None:
        value = (
            base_time + timedelta(seconds=rng.randrange(-86400, 30 * 86400))
            if base_time
            else make_datetime()
        )
        malformed = [
            "",
            "soon",
            "2018-02-30 10:00:00",
            "2018-01-02",
            "2018-01-02T03:04:05",
            None,
        ]
        return rng.choice(malformed) if rng.random() < 0.08 else str(value)

    def make_order(index: int) -> dict:
        # 00:30 on this date falls in a DST gap, so it does not exist in the test session time zone.
        purchased_at = choose_skewed(datetime(2017, 10, 15, 0, 30), make_datetime())
        statuses = ["delivered"] * 9 + ["canceled", "unavailable", "shipped", "created"]
        return {
            "order_id": f"o{index}",
            "customer_id": maybe_null(make_skewed_key("c", size)),
            "order_status": (
                maybe_null(rng.choice([*statuses, "Canceled"]))
                if index
                else "delivered"
            ),
            "order_purchase_timestamp": rng.choice([str(purchased_at)] * 9 + ["soon"]),
            "order_approved_at": make_raw_timestamp(purchased_at),
            "order_delivered_carrier_date": make_raw_timestamp(purchased_at),
            "order_delivered_customer_date": make_raw_timestamp(purchased_at),
            "order_estimated_delivery_date": make_raw_timestamp(purchased_at),
        }

    def make_location(prefix: str) -> dict:
        return {
            f"{prefix}_city": maybe_null(
                choose_skewed("vila", "Vila", "vila ", "sé", "se\u0301", "")
            ),
            f"{prefix}_state": maybe_null(choose_skewed("AA", "aa", "BB", "CC")),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10)

    categories = ["kits_3d", "Kits_3d", "unknown", "café_sets", "\U0001f9f8", "\uff5a"]
    items = [
        {
            "order_id": make_skewed_key("o", size),
            "product_id": maybe_null(make_skewed_key("p", 40)),
            "seller_id": maybe_null(make_skewed_key("s", 12)),
            "shipping_limit_date": make_raw_timestamp(),
            "price": maybe_null(
                rng.choice([0.0, 7.0, 13.0, rng.randrange(1, 4000) / 4])
            ),
            "freight_value": maybe_null(
                rng.choice([0.0, 3.0, 7.0, rng.randrange(1, 200) / 4])
            ),
        }
        for _ in range(3 * size)
    ]
    payments = [
        {
            "order_id": make_skewed_key("o", size),
            "payment_type": maybe_null(
                choose_skewed("credit_card", "boleto", "voucher", "Voucher", "")
            ),
            "payment_installments": maybe_null(rng.randrange(13)),
            "payment_value": maybe_null(rng.randrange(2000) / 4),
        }
        for _ in range(2 * size)
    ]
    reviews = [
        {
            "order_id": make_skewed_key("o", size),
            "review_score": maybe_null(rng.randint(1, 5)),
            "review_comment_message": choose_skewed(
                None, "", ' a,"b"\\', "x\r\ny\n", *categories
            ),
            "review_creation_date": maybe_null(
                choose_skewed("2018-01-01 00:00:00", "junk", make_raw_timestamp())
            ),
        }
        for _ in range(2 * size)
    ]
    probabilities = [0.0, 0.1, 0.29, 0.3, 0.4, 0.5, 0.55, 0.57, 0.7, 0.75, 0.9, 1.0]
    return {
        "shop_orders": [make_order(index) for index in range(size)],
        "order_items": add_duplicates(items),
        "order_payments": add_duplicates(payments),
        "order_reviews": add_duplicates(reviews),
        "shop_customers": [
            {
                "customer_id": f"c{index}",
                "customer_unique_id": maybe_null(make_skewed_key("u", size // 3)),
                "customer_zip_code_prefix": maybe_null(rng.randrange(99999)),
                **make_location("customer"),
            }
            for index in range(size)
        ],
        "shop_products": [
            {
                "product_id": f"p{index}",
                "product_category_name": maybe_null(choose_skewed(*categories)),
                **{
                    name: maybe_null(float(rng.randrange(60)))
                    for name in PRODUCT_MEASURES
                },
            }
            for index in range(40)
        ],
        "shop_sellers": [
            {"seller_id": f"s{index}", **make_location("seller")} for index in range(12)
        ],
        "prediction_logs": [
            {
                "log_id": index,
                "order_id": maybe_null(make_skewed_key("o", size)),
                "model_version": maybe_null(rng.choice(["1", "2"])),
                "input_data": "{}",
                "risk_probability": rng.choice(probabilities),
                "prediction": rng.randrange(2),
                "created_at": choose_skewed(datetime(2018, 11, 4), make_datetime()),
            }
            for index in range(size)
        ],
        "model_scores": [
            {
                "example_id": index,
                "model_name": model,
                "dataset": rng.choice(datasets),
                "fold": maybe_null(rng.randint(1, 3)),
                "y_true": rng.choice(classes),
                "y_proba": choose_skewed(0.5, rng.random(), *probabilities),
            }
            for model, datasets, classes in [
                ("ordinary", ["train", "test", "cv"], [0, 0, 1]),
                ("no_positives", ["train", "test", "cv"], [0]),
                ("only_positives", ["test", "cv"], [1]),
                ("never_tested", ["train"], [0, 1]),
            ]
            for index in range(size // 2)
        ],
    }
