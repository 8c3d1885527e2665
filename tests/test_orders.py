"""Tests for null handling, tie-breaking and leakage in order tables, using hand-written rows."""

from datetime import datetime

import pytest

from ordersentry import Shop
from ordersentry.columns import (
    FEATURED_COLUMNS,
    QUANTITATIVE_FEATURES,
    MODEL_FEATURES,
    POST_ORDER_COLUMNS,
    PURCHASE_TIME,
    TARGET,
    feature_columns,
)
from ordersentry.orders import facts, features
from ordersentry.orders.history import DIMENSIONS, SELLER, with_history
from ordersentry.orders.labels import build_labelled_orders, with_labels
from ordersentry.settings import Settings
from ordersentry.sources.schemas import SOURCE_TABLES, ORDERS, REVIEWS
from ordersentry.sources.shop import MissingColumnsError
from ordersentry.sources.storage import create_local_dataframe
from tests.shops import make_shop
from tests.support import assert_same_rows, collect_by_key


def create_order(order_id: str, status: str = "delivered", **columns) -> dict:
    return {"order_id": order_id, "order_status": status, **columns}


def test_history_counts_only_earlier_labelled_orders(spark):
    def make_timestamp(day):
        return datetime(2018, 1, day)

    rows = [
        ("undated", "a", None, 1),
        ("first", "a", make_timestamp(1), 1),
        ("tie_b", "a", make_timestamp(3), 1),
        ("tie_a", "a", make_timestamp(3), 0),
        ("open", "a", make_timestamp(2), None),
        ("other", "b", make_timestamp(4), 1),
        ("keyless_1", None, make_timestamp(1), 1),
        ("keyless_2", None, make_timestamp(2), 0),
    ]
    schema = f"order_id string, {SELLER.key} string, {PURCHASE_TIME} timestamp_ntz, {TARGET} int"
    history_df = with_history(create_local_dataframe(spark, rows, schema), SELLER)
    actual = history_df.select("order_id", *SELLER.columns, SELLER.all_orders).collect()
    assert {row[0]: row[1:] for row in actual} == {
        "first": (0, 0, 0.0, 4),
        "open": (1, 1, 1.0, 4),
        "tie_a": (1, 1, 1.0, 4),
        "tie_b": (1, 2, 0.5, 4),
        "undated": (2, 3, 2 / 3, 4),
        "other": (0, 0, 0.0, 1),
        "keyless_1": (None, None, 0.0, None),
        "keyless_2": (None, None, 0.0, None),
    }


def test_history_does_not_leak_future_orders(spark, awkward_dir):
    full_shop = Shop.from_parquet(spark, awkward_dir)
    before_cutoff = f"{PURCHASE_TIME} < TIMESTAMP_NTZ '2018-01-01'"
    source_dfs = {source.name: full_shop.table(source) for source in SOURCE_TABLES}
    truncated_shop = Shop.from_frames(
        spark, source_dfs | {ORDERS.name: source_dfs[ORDERS.name].filter(before_cutoff)}
    )
    columns = [
        "order_id",
        PURCHASE_TIME,
        *(name for d in DIMENSIONS for name in d.columns),
    ]
    assert_same_rows(
        features.build_order_columns(truncated_shop, columns),
        features.build_order_columns(full_shop, columns).filter(before_cutoff),
    )


def test_including_open_orders_does_not_change_labelled_orders(spark, awkward_dir):
    shop = Shop.from_parquet(spark, awkward_dir)
    orders_df = features.build_scoreable_orders(shop, include_open=True)
    open_statuses = {
        row.order_status for row in orders_df.filter(f"{TARGET} IS NULL").collect()
    }
    assert open_statuses == {"shipped", "created"}
    labelled_df = orders_df.filter(f"{TARGET} IS NOT NULL").drop("order_status")
    assert_same_rows(labelled_df, features.build_scoreable_orders(shop))


def test_review_columns_are_aggregated_independently(spark):
    def create_review(order_id, day, score, message):
        date = day and f"2018-01-0{day} 00:00:00"
        values = {"review_score": score, "review_comment_message": message}
        return {"order_id": order_id, "review_creation_date": date, **values}

    reviews = [
        create_review("gaps", 1, 5, "x"),
        create_review("gaps", 2, 4, None),
        create_review("gaps", None, None, None),
        create_review("undated_wins", 9, 5, "z"),
        create_review("undated_wins", None, 1, ""),
        create_review("tie", 3, 2, "b"),
        create_review("tie", 3, 3, "a"),
    ]
    latest_df = facts.aggregate_review_facts(
        make_shop(spark, order_reviews=reviews).table(REVIEWS)
    )
    assert sorted(map(tuple, latest_df.collect())) == [
        ("gaps", 4, datetime(2018, 1, 2), "x"),
        ("tie", 3, datetime(2018, 1, 3), "b"),
        ("undated_wins", 1, datetime(2018, 1, 9), ""),
    ]


def test_distinguishes_missing_child_rows_from_all_null_rows(spark):
    shop = make_shop(
        spark,
        shop_orders=[create_order("none"), create_order("nulls")],
        order_items=[{"order_id": "nulls"}],
        order_payments=[{"order_id": "nulls"}],
    )
    expected = {
        "item_count": (None, 0),
        "total_price": (None, 0.0),
        "payment_type": (None, ""),
        "payment_type_count": (1, 0),
        "freight_ratio": (0.0, 0.0),
        "main_seller_id": (None, None),
        "main_product_category": ("unknown", "unknown"),
        "total_product_weight_g": (0.0, 0.0),
        "avg_product_weight_g": (None, None),
        "avg_product_volume_cm3": (0.0, 0.0),
        "approval_delay_hours": (None, None),
        "is_first_order": (0, 0),
        "is_new_seller": (0, 0),
        "is_urgent_shipping": (0, 0),
    }
    rows = collect_by_key(
        features.build_order_columns(shop, ["order_id", *expected]), "order_id"
    )
    assert {
        name: (rows["none"][name], rows["nulls"][name]) for name in expected
    } == expected


@pytest.mark.parametrize(
    ("policy", "problems"),
    [
        ("status", {"lost"}),
        ("status_or_severe_delay", {"lost", "very_late", "no_estimate"}),
        ("risk_score", {"lost", "very_late", "no_estimate", "late", "furious"}),
    ],
)
def test_label_policies(spark, policy, problems):
    def create_delivered_order(order_id, day, estimated_at="2018-01-01 00:00:00"):
        delivered_at = f"2018-01-{day} 12:00:00"
        return create_order(
            order_id,
            order_delivered_customer_date=delivered_at,
            order_estimated_delivery_date=estimated_at,
        )

    shop = make_shop(
        spark,
        shop_orders=[
            create_delivered_order("a_week", "08"),
            create_delivered_order("late", "09"),
            create_delivered_order("very_late", "17"),
            create_delivered_order("no_estimate", "02", None),
            create_order("lost", "unavailable"),
            create_order("unhappy"),
            create_order("furious"),
            create_order("misspelt", "canceled "),
        ],
        order_reviews=[
            {"order_id": "unhappy", "review_score": 2},
            {"order_id": "furious", "review_score": 1},
        ],
    )
    rows = collect_by_key(
        with_labels(build_labelled_orders(shop, "review_score"), policy), "order_id"
    )
    assert {key for key, row in rows.items() if row[TARGET]} == problems
    assert {key: row.risk_score for key, row in rows.items()} == {
        "a_week": 0,
        "late": 2,
        "very_late": 3,
        "no_estimate": 3,
        "lost": 4,
        "unhappy": 1,
        "furious": 2,
    }


def test_modeling_window_includes_start_and_excludes_end(spark):
    timestamps = [
        "2016-12-31 23:59:59",
        "2017-01-01 00:00:00",
        "2018-09-01 00:00:00",
        None,
    ]
    orders = [
        create_order(str(n), order_purchase_timestamp=ts)
        for n, ts in enumerate(timestamps)
    ]
    labelled_df = build_labelled_orders(make_shop(spark, shop_orders=orders))
    assert [
        tuple(row) for row in features.select_modeling_rows(labelled_df).collect()
    ] == [("1", 0)]
    assert (
        features.select_modeling_rows(
            labelled_df, Settings(train_start=None, train_end=None)
        ).count()
        == 4
    )
    with pytest.raises(MissingColumnsError, match=TARGET):
        features.select_modeling_rows(labelled_df.drop(TARGET))


def test_feature_lists():
    assert (len(FEATURED_COLUMNS), len(MODEL_FEATURES), len(QUANTITATIVE_FEATURES)) == (
        70,
        60,
        37,
    )
    assert not set(FEATURED_COLUMNS) & set(POST_ORDER_COLUMNS)
    rates_only = feature_columns([*FEATURED_COLUMNS, *POST_ORDER_COLUMNS], "rates_only")
    assert SELLER.rate in rates_only
    assert not {SELLER.orders, TARGET, "order_id", *POST_ORDER_COLUMNS} & set(
        rates_only
    )


def test_rejects_unknown_fact_columns(spark):
    with pytest.raises(ValueError, match="shoe_size"):
        build_labelled_orders(make_shop(spark), "shoe_size")
