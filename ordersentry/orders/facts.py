"""Per-order facts from the customer, lines, payments and reviews of each order.

Lines, payments and reviews are aggregated to one row per order before joining, to avoid join
fan-out. Jobs request facts by name, and only the required source tables are read.
"""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ordersentry.columns import ORDER_ID
from ordersentry.functions.sql import (
    aggregate,
    with_columns,
    flag,
    literal,
    select_definitions,
)
from ordersentry.functions.text import join_sorted
from ordersentry.operators.groups import (
    has_large_group,
    is_broadcastable,
    bucketed_join,
    lookup_join,
    aggregate_by_key,
)
from ordersentry.operators.running import fits_plain_window
from ordersentry.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    SourceTable,
)
from ordersentry.sources.shop import Shop
from ordersentry.sources.storage import BucketSpec, repartition_by_buckets, materialize

UNKNOWN_CATEGORY = "unknown"

# Approximate maximum number of orders whose facts or histories a task holds in memory.
ORDERS_PER_BUCKET = 200_000

CUSTOMER_FACTS = tuple(CUSTOMERS.types)[1:]

_VOLUME = "coalesce(product_length_cm * product_height_cm * product_width_cm, 0D)"
PHYSICAL_FACTS = {
    "total_product_weight_g": "sum(product_weight_g)",
    "avg_product_weight_g": "avg(product_weight_g)",
    "max_product_weight_g": "max(product_weight_g)",
    "total_product_volume_cm3": f"sum({_VOLUME})",
    "avg_product_volume_cm3": f"avg({_VOLUME})",
    "max_product_volume_cm3": f"max({_VOLUME})",
    "avg_product_photos_qty": "avg(product_photos_qty)",
    "avg_product_description_length": "avg(product_description_lenght)",
}
_LINE_AGGREGATES = {
    "item_count": "count(product_id)",
    "total_price": "coalesce(sum(price), 0D)",
    "total_freight_value": "coalesce(sum(freight_value), 0D)",
    "earliest_shipping_limit": "min(shipping_limit_date)",
    **PHYSICAL_FACTS,
}
_LINE_DISTINCT_COUNTS = {
    "product_count": "product_id",
    "seller_count": "seller_id",
    "seller_city_nunique": "seller_city",
    "seller_state_nunique": "seller_state",
    "category_count": "product_category_name",
}
_LINE_MODES = {
    "main_seller_id": "seller_id",
    "seller_state_mode": "seller_state",
    "main_product_category": "product_category_name",
}
LINE_FACTS = (*_LINE_AGGREGATES, *_LINE_DISTINCT_COUNTS, *_LINE_MODES)

# An order's set of payment types is itself an output, so the collected set cannot be smaller.
PAYMENT_FACTS = {
    "payment_type": join_sorted("collect_set(payment_type)"),
    "payment_installments_max": "max(payment_installments)",
    "payment_count": "count(payment_type)",
    "total_payment_value": "coalesce(sum(payment_value), 0D)",
    "payment_type_count": "CAST(size(collect_set(payment_type)) AS BIGINT)",
    "has_voucher": "max(" + flag("payment_type = 'voucher'") + ")",
    "has_boleto": "max(" + flag("payment_type = 'boleto'") + ")",
}


def dated_review_expr(column: str, date_column: str = "review_creation_date") -> str:
    """Build a struct expression whose maximum holds the latest review value; null for null values.

    Reviews without a date sort as the latest, and ties on date resolve to the greater value.
    """
    sort_fields = f"{date_column} IS NULL AS undated, {date_column} AS date"
    return f"IF({column} IS NULL, NULL, struct({sort_fields}, {column} AS value))"


# Score and message are selected independently, so they can come from different reviews.
REVIEW_FACTS = {
    "review_score": f"max({dated_review_expr('review_score')}).value",
    "review_creation_date": "max(review_creation_date)",
    "review_comment_message": f"max({dated_review_expr('review_comment_message')}).value",
}

# Defaults for orders with no source data for a fact. Other facts stay null.
_DEFAULTS = {
    "seller_city_nunique": 0,
    "seller_state_nunique": 0,
    "category_count": 0,
    "main_product_category": UNKNOWN_CATEGORY,
    "total_product_weight_g": 0.0,
    "total_product_volume_cm3": 0.0,
    "avg_product_volume_cm3": 0.0,
    "max_product_volume_cm3": 0.0,
    "payment_type_count": 1,
    "has_voucher": 0,
    "has_boleto": 0,
}

_FACTS_BY_SOURCE = (
    (CUSTOMERS, CUSTOMER_FACTS),
    (ITEMS, LINE_FACTS),
    (SELLERS, ("seller_state_mode", "seller_city_nunique", "seller_state_nunique")),
    (PRODUCTS, ("main_product_category", "category_count", *PHYSICAL_FACTS)),
    (PAYMENTS, PAYMENT_FACTS),
    (REVIEWS, REVIEW_FACTS),
)
FACTS = (*CUSTOMER_FACTS, *LINE_FACTS, *PAYMENT_FACTS, *REVIEW_FACTS)


def get_fact_sources(names: Collection[str]) -> list[SourceTable]:
    """Return the source tables required for the requested facts."""
    unknown = set(names).difference(FACTS)
    if unknown:
        raise ValueError(f"Unknown order facts: {', '.join(sorted(unknown))}")
    return [source for source, facts in _FACTS_BY_SOURCE if set(facts) & set(names)]


def choose_order_buckets(
    spark: SparkSession, max_orders: int | None
) -> BucketSpec | None:
    """Return an order ID bucket spec sized for ``max_orders``, or None if it is small or unknown."""
    if max_orders is None or fits_plain_window(max_orders):
        return None
    cores = spark.sparkContext.defaultParallelism
    return BucketSpec(
        ORDER_ID, cores * math.ceil(max_orders / (cores * ORDERS_PER_BUCKET))
    )


def aggregate_line_facts(
    lines: DataFrame,
    names: Collection[str],
    probe: DataFrame | None = None,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Aggregate the requested facts per order from lines enriched with product and seller columns."""
    definitions = (_LINE_AGGREGATES, _LINE_DISTINCT_COUNTS, _LINE_MODES)
    return aggregate_by_key(
        lines,
        ORDER_ID,
        *(select_definitions(mapping, names) for mapping in definitions),
        probe,
        buckets,
    )


def enrich_lines(
    shop: Shop,
    dimensions: Collection[SourceTable] = (SELLERS, PRODUCTS),
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Left-join order lines to the seller and/or product dimensions; unmatched lines get nulls.

    Pass ``buckets`` if the lines will be bucketed downstream.
    """
    lines = shop.table(ITEMS)
    # Join sellers last: they are more often broadcastable, which keeps their columns out of a shuffle.
    for source in (PRODUCTS, SELLERS):
        if source in dimensions:
            if source is SELLERS and is_broadcastable(shop.table(SELLERS)):
                lines = repartition_by_buckets(lines, buckets)
            lines = lookup_join(
                lines, shop.table(source), source.key, probe=shop.table(ITEMS)
            )
    return lines


def materialize_lines(shop: Shop, buckets: BucketSpec | None) -> DataFrame | None:
    """Materialize the output of ``enrich_lines``, bucketed by order, for reuse across tables.

    Return None if ``buckets`` is not given or any order has too many lines for one task.
    """
    if not buckets or has_large_group(shop.raw(ITEMS), ORDER_ID):
        return None
    return materialize(enrich_lines(shop, buckets=buckets), buckets)


def get_shop_line_facts(
    shop: Shop,
    names: Collection[str],
    buckets: BucketSpec | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Return the requested line facts for each order that has lines.

    Uses ``lines`` from ``materialize_lines`` if given, and the source tables otherwise.
    """
    if lines is None:
        use_buckets = buckets and not has_large_group(shop.raw(ITEMS), ORDER_ID)
        lines = enrich_lines(
            shop, get_fact_sources(names), buckets if use_buckets else None
        )
    return aggregate_line_facts(lines, names, shop.raw(ITEMS), buckets)


def bucket_by_order(df: DataFrame, buckets: BucketSpec | None) -> DataFrame:
    """Repartition into order buckets, unless any order has too many rows for one task."""
    return (
        repartition_by_buckets(df, buckets)
        if buckets and not has_large_group(df, ORDER_ID)
        else df
    )


def aggregate_payment_facts(
    payments: DataFrame, names: Collection[str] = PAYMENT_FACTS
) -> DataFrame:
    """Aggregate the requested payment facts for each order that has payments."""
    return aggregate(
        payments.groupBy(ORDER_ID), select_definitions(PAYMENT_FACTS, names)
    )


def aggregate_review_facts(
    reviews: DataFrame, names: Collection[str] = REVIEW_FACTS
) -> DataFrame:
    """Return the latest review values for each order that has reviews."""
    return aggregate(reviews.groupBy(ORDER_ID), select_definitions(REVIEW_FACTS, names))


def join_facts(
    orders: DataFrame, facts: DataFrame, buckets: BucketSpec | None = None
) -> DataFrame:
    """Left-join per-order facts and fill nulls with their defaults."""
    defaults = select_definitions(_DEFAULTS, facts.columns)
    fill_exprs = {
        name: f"coalesce({name}, {literal(value)})" for name, value in defaults.items()
    }
    return with_columns(bucketed_join(orders, facts, ORDER_ID, buckets), fill_exprs)


def with_facts(
    orders: DataFrame,
    shop: Shop,
    names: Collection[str],
    buckets: BucketSpec | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Add the requested customer, line, payment and review facts not already in ``orders``.

    ``lines`` is the output of ``materialize_lines``, if available.
    """
    names = [name for name in names if name not in orders.columns]
    sources = get_fact_sources(names)
    shop.validate(*sources)

    # Join customers first, so that all later joins share the same partitioning by order.
    if CUSTOMERS in sources:
        customer_columns = [name for name in CUSTOMER_FACTS if name in names]
        customers = shop.table(CUSTOMERS).select(CUSTOMERS.key, *customer_columns)
        orders = lookup_join(orders, customers, CUSTOMERS.key)
    if ITEMS in sources:
        orders = join_facts(
            orders, get_shop_line_facts(shop, names, buckets, lines), buckets
        )
    if PAYMENTS in sources:
        payments = bucket_by_order(shop.table(PAYMENTS), buckets)
        orders = join_facts(orders, aggregate_payment_facts(payments, names), buckets)
    if REVIEWS in sources:
        reviews = bucket_by_order(shop.table(REVIEWS), buckets)
        orders = join_facts(orders, aggregate_review_facts(reviews, names), buckets)
    return orders
