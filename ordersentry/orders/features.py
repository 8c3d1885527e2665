"""Order features, computed from data available at purchase time.

Features are built in four dependent layers: facts from the other source tables, row-level
features, historical aggregates, and flags. Jobs request columns by name, and only the joins,
windows and scans those columns require are run.

Four values are not point-in-time and use the whole labelled period: the median approval delay,
the two high-risk thresholds and a seller's total order count.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ordersentry.columns import (
    FEATURED_COLUMNS,
    ORDER_ID,
    PURCHASE_TIME,
    TARGET,
    feature_columns,
)
from ordersentry.functions.numbers import ratio_or_zero, round_for_comparison
from ordersentry.functions.sql import (
    with_columns,
    double_literal,
    flag,
    literal,
    select_definitions,
)
from ordersentry.functions.times import days_between, hours_between, time_literal
from ordersentry.operators.groups import bucketed_join
from ordersentry.operators.quantiles import OrderStatistics
from ordersentry.operators.running import fits_plain_window
from ordersentry.orders.facts import FACTS, UNKNOWN_CATEGORY, choose_order_buckets
from ordersentry.orders.history import (
    CATEGORY,
    CUSTOMER,
    DIMENSIONS,
    SELLER,
    build_history_tables,
)
from ordersentry.orders.labels import (
    DELIVERY_OUTCOME,
    build_labelled_orders,
    with_policy_metadata,
)
from ordersentry.session import WIDE_TABLE_CONF, default_settings
from ordersentry.settings import Settings
from ordersentry.sources.schemas import ORDERS
from ordersentry.sources.shop import MissingColumnsError, Shop
from ordersentry.sources.storage import materialize_result

TIME_FEATURES = {
    "purchase_year": f"year({PURCHASE_TIME})",
    "purchase_month": f"month({PURCHASE_TIME})",
    "purchase_dayofweek": f"weekday({PURCHASE_TIME})",
    "purchase_hour": f"hour({PURCHASE_TIME})",
    "is_weekend": flag(f"weekday({PURCHASE_TIME}) >= 5"),
    "is_night_order": flag(f"hour({PURCHASE_TIME}) <= 6"),
}

_ORDER_VALUE = "coalesce(total_price, 0D) + coalesce(total_freight_value, 0D)"
MONEY_FEATURES = {
    "order_total_value": _ORDER_VALUE,
    "freight_ratio": ratio_or_zero("total_freight_value", _ORDER_VALUE),
    "avg_item_price": ratio_or_zero("total_price", "item_count"),
    "is_multi_item_order": flag("item_count > 1"),
    "is_multi_seller_order": flag("seller_count > 1"),
    "is_installment_payment": flag("payment_installments_max > 1"),
}

_SHIPPING_DAYS = days_between(PURCHASE_TIME, "earliest_shipping_limit")

# Row-level features derived from an order's own columns and facts.
ROW_FEATURES = {
    **TIME_FEATURES,
    **MONEY_FEATURES,
    "estimated_delivery_days": days_between(
        PURCHASE_TIME, "order_estimated_delivery_date"
    ),
    "recorded_approval_hours": hours_between(PURCHASE_TIME, "order_approved_at"),
    "shipping_limit_days": _SHIPPING_DAYS,
    "is_urgent_shipping": flag(f"{_SHIPPING_DAYS} <= 3"),
    "same_customer_seller_state": flag("customer_state = seller_state_mode"),
    "is_unknown_category": flag(f"main_product_category = {literal(UNKNOWN_CATEGORY)}"),
}

# Exact quantiles over all labelled orders, as (column, probability).
CUTOFFS = {
    "median_approval_hours": ("recorded_approval_hours", 0.5),
    "risky_seller_rate": (SELLER.rate, 0.75),
    "risky_category_rate": (CATEGORY.rate, 0.75),
}

_RISKY_SELLER = f"{SELLER.rate} >= risky_seller_rate"
RISK_FLAGS = {
    "is_first_order": flag(f"{CUSTOMER.orders} = 0"),
    "is_high_risk_seller": flag(_RISKY_SELLER),
    "is_high_risk_category": flag(f"{CATEGORY.rate} >= risky_category_rate"),
    "is_new_seller": flag(f"{SELLER.orders} <= 5"),
    "heavy_multiitem_order": flag(
        f"is_multi_item_order = 1 AND {round_for_comparison('freight_ratio')} > 0.3D"
    ),
    "risky_long_delivery": flag(f"estimated_delivery_days > 20 AND {_RISKY_SELLER}"),
}

# Features that depend on the historical aggregates and cutoffs.
FINAL_FEATURES = {
    "approval_delay_hours": "coalesce(recorded_approval_hours, median_approval_hours)",
    **RISK_FLAGS,
}


def _expand_dependencies(
    columns: Collection[str], definitions: Mapping[str, str]
) -> set[str]:
    """Return ``columns`` plus every word token in their SQL definitions, where defined."""
    return {
        *columns,
        *re.findall(
            r"\w+", " ".join(select_definitions(definitions, columns).values())
        ),
    }


def _get_downstream_inputs(columns: Collection[str]) -> set[str]:
    required_cols = _expand_dependencies([ORDER_ID, TARGET, *columns], FINAL_FEATURES)
    for dimension in DIMENSIONS:
        if required_cols & {*dimension.columns, dimension.all_orders}:
            required_cols |= {dimension.rate, dimension.key, PURCHASE_TIME}
    return required_cols


def with_features(
    orders: DataFrame, columns: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Compute the requested features and return exactly ``columns``.

    ``orders`` must contain the target and the required facts. Existing history columns are
    reused. ``max_rows`` is a known upper bound on its row count.
    """
    required_cols = _get_downstream_inputs(columns)
    cutoffs = select_definitions(CUTOFFS, required_cols)

    # Defer features whose inputs are retained anyway, to keep intermediate rows narrow.
    dropped_cols = set(orders.columns) - required_cols
    quantile_cols = {column for column, _ in cutoffs.values()}
    deferred_exprs = {
        name: definition
        for name, definition in select_definitions(
            ROW_FEATURES, required_cols - quantile_cols
        ).items()
        if not dropped_cols & _expand_dependencies([name], ROW_FEATURES)
    }
    orders = with_columns(
        orders, select_definitions(ROW_FEATURES, required_cols - deferred_exprs.keys())
    )
    orders = orders.select(*(name for name in orders.columns if name in required_cols))
    dimensions = [
        d
        for d in DIMENSIONS
        if d.rate in required_cols and d.rate not in orders.columns
    ]

    tables = build_history_tables(orders, dimensions, max_rows, stored=bool(cutoffs))
    joined_df = tables[0]
    buckets = choose_order_buckets(orders.sparkSession, max_rows)
    for dimension, history_df in zip(dimensions, tables[1:]):
        joined_df = bucketed_join(
            joined_df, history_df.drop(TARGET, dimension.rate), ORDER_ID, buckets
        )
        deferred_exprs[dimension.rate] = ratio_or_zero(
            dimension.problems, dimension.orders
        )
    joined_df = with_columns(joined_df, deferred_exprs)
    if cutoffs:
        joined_df = with_columns(joined_df, _compute_cutoffs(tables, cutoffs))
    return with_columns(joined_df, select_definitions(FINAL_FEATURES, columns)).select(
        *columns
    )


def _compute_cutoffs(
    tables: Sequence[DataFrame], cutoffs: Mapping[str, tuple]
) -> dict[str, str]:
    """Compute the cutoffs as SQL literals, sharing scans of the tables that contain their columns."""
    cutoff_cols = {name: column for name, (column, _) in cutoffs.items()}
    projected_dfs = [
        df.filter(f"{TARGET} IS NOT NULL").select(*present_cols)
        for df in tables
        if (
            present_cols := [
                column for column in cutoff_cols.values() if column in df.columns
            ]
        )
    ]
    values_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), projected_dfs
    )
    quantiles = OrderStatistics(values_df, cutoff_cols).quantiles(
        {n: [p] for n, (_, p) in cutoffs.items()}
    )
    return {name: double_literal(value) for name, (value,) in quantiles.items()}


def build_order_columns(
    shop: Shop,
    columns: Sequence[str],
    include_open: bool = False,
    reused: bool = False,
    policy: str = "status",
    orders: DataFrame | None = None,
) -> DataFrame:
    """Build the requested source, fact, feature and history columns for each labelled order.

    With ``include_open``, open orders are included with a null target. They do not contribute to
    histories, totals or quantiles, so labelled rows are unaffected. Set ``reused`` to materialize
    a result that will be read more than once. The target and histories use the label ``policy``.
    See ``build_labelled_orders`` for ``orders``.
    """
    required_cols = _expand_dependencies(_get_downstream_inputs(columns), ROW_FEATURES)
    facts = [name for name in FACTS if name in required_cols]
    needs_history = any(dimension.rate in required_cols for dimension in DIMENSIONS)
    max_rows = shop.row_count(ORDERS) if needs_history else None
    buckets = choose_order_buckets(shop.spark, max_rows)
    orders = build_labelled_orders(
        shop,
        *facts,
        include_open=include_open,
        policy=policy,
        buckets=buckets,
        orders=orders,
    )
    orders = with_columns(orders, select_definitions(DELIVERY_OUTCOME, columns))

    with default_settings(shop.spark, WIDE_TABLE_CONF if buckets else {}):
        # For small inputs, computing the cutoffs already materializes the orders as one table.
        if not reused or (
            required_cols & CUTOFFS.keys() and fits_plain_window(max_rows)
        ):
            return with_features(orders, columns, max_rows)
        return materialize_result(
            shop.spark, lambda: with_features(orders, columns, max_rows)
        )


def build_feature_table(
    shop: Shop,
    reused: bool = True,
    policy: str = "status",
    orders: DataFrame | None = None,
) -> DataFrame:
    """Build the feature table from the source tables, or from ``orders`` with facts joined."""
    return with_policy_metadata(
        build_order_columns(shop, FEATURED_COLUMNS, False, reused, policy, orders),
        policy,
    )


def build_scoreable_orders(
    shop: Shop,
    include_open: bool = False,
    reused: bool = True,
    policy: str = "status",
    feature_set: str = "everything",
) -> DataFrame:
    """Build the training and scoring columns: order id, purchase time, target and features.

    With ``include_open``, ``order_status`` is included to identify open orders.
    """
    status_cols = ["order_status"] if include_open else []
    columns = [
        ORDER_ID,
        PURCHASE_TIME,
        TARGET,
        *feature_columns(FEATURED_COLUMNS, feature_set),
    ]
    return with_policy_metadata(
        build_order_columns(shop, columns + status_cols, include_open, reused, policy),
        policy,
    )


def is_modeling_row(settings: Settings = Settings()) -> str:
    """Return a SQL predicate for labelled orders in the modelling window; it is never null.

    Apply it after building the histories, which must still count orders before the window.
    """
    conditions = [f"{TARGET} IS NOT NULL"]
    if settings.train_start:
        conditions.append(f"{PURCHASE_TIME} >= {time_literal(settings.train_start)}")
    if settings.train_end:
        conditions.append(f"{PURCHASE_TIME} < {time_literal(settings.train_end)}")
    if settings.train_start or settings.train_end:
        conditions.append(f"{PURCHASE_TIME} IS NOT NULL")
    return f"({' AND '.join(conditions)})"


def select_modeling_rows(
    features_df: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Select the id, target and model features of the orders in the modelling window."""
    if TARGET not in features_df.columns:
        raise MissingColumnsError(
            f"The featured table lacks the target column {TARGET}"
        )
    feature_cols = feature_columns(features_df.columns, settings.feature_set)
    return features_df.filter(is_modeling_row(settings)).select(
        ORDER_ID, TARGET, *feature_cols
    )
