"""Point-in-time history features for an order's customer, seller and category.

Orders are sorted by purchase time (nulls last), then by id. An order's history covers only the
preceding labelled orders, so its own outcome can never leak into its features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordersentry.columns import ORDER_ID, PURCHASE_TIME, TARGET
from ordersentry.functions.numbers import ratio_or_zero
from ordersentry.functions.sql import with_columns, flag
from ordersentry.operators.running import fits_plain_window, with_running_totals
from ordersentry.orders.facts import choose_order_buckets
from ordersentry.session import MANY_GROUPS_CONF, default_settings, map_concurrently
from ordersentry.sources.storage import materialize

_SORT_KEYS = (f"{PURCHASE_TIME} IS NULL", PURCHASE_TIME, ORDER_ID)


@dataclass(frozen=True)
class Dimension:
    """A grouping key for orders and the names of its history columns."""

    name: str
    key: str
    problems: str
    orders: str
    rate: str
    all_orders: str | None = None

    @property
    def columns(self) -> tuple[str, str, str]:
        return self.problems, self.orders, self.rate


CUSTOMER = Dimension(
    "customer",
    key="customer_unique_id",
    problems="customer_historical_problematic",
    orders="customer_historical_orders",
    rate="customer_historical_problem_rate",
)
SELLER = Dimension(
    "seller",
    key="main_seller_id",
    problems="seller_historical_problem_count",
    orders="seller_historical_order_count",
    rate="seller_historical_problem_rate",
    all_orders="seller_total_order_count",
)
CATEGORY = Dimension(
    "category",
    key="main_product_category",
    problems="category_historical_problem_count",
    orders="category_historical_order_count",
    rate="category_historical_problem_rate",
)
DIMENSIONS = (CUSTOMER, SELLER, CATEGORY)
HISTORY_KEYS = tuple(dimension.key for dimension in DIMENSIONS)


def build_history_tables(
    orders: DataFrame,
    dimensions: Sequence[Dimension],
    at_most: int | None = None,
    stored: bool = False,
) -> list[DataFrame]:
    """Return tables that, joined on order id, give ``orders`` with each dimension's history.

    For large inputs with several dimensions, each history is a separate narrow table, and the
    wide rows stay in the buckets from ``choose_order_buckets`` to avoid a shuffle. Otherwise a
    single table is returned. With ``stored``, all returned tables are materialized.
    """
    maybe_materialize = materialize if stored else lambda df: df
    if len(dimensions) <= 1 or fits_plain_window(at_most):
        for dimension in dimensions:
            orders = with_history(orders, dimension, at_most)
        return [maybe_materialize(orders)]

    with default_settings(orders.sparkSession, MANY_GROUPS_CONF):
        orders = materialize(orders, choose_order_buckets(orders.sparkSession, at_most))

    def build_dimension_history(dimension: Dimension) -> DataFrame:
        projected_df = orders.select(ORDER_ID, TARGET, PURCHASE_TIME, dimension.key)
        history_df = with_history(projected_df, dimension, stored=True)
        return maybe_materialize(history_df.drop(PURCHASE_TIME, dimension.key))

    return [
        orders,
        *map_concurrently(orders.sparkSession, build_dimension_history, dimensions),
    ]


def with_history(
    orders: DataFrame,
    dimension: Dimension,
    at_most: int | None = None,
    stored: bool = False,
) -> DataFrame:
    """Add the prior order count, problem count and problem rate for one dimension.

    Orders with a null target get history columns but do not contribute to the counts. A null key
    gives null counts and a rate of 0. ``at_most`` and ``stored`` describe ``orders`` as in
    ``with_running_totals``.
    """
    is_labelled = flag(f"{TARGET} IS NOT NULL")
    prior_sums = {dimension.problems: TARGET, dimension.orders: is_labelled}
    group_sums = {dimension.all_orders: is_labelled} if dimension.all_orders else {}
    totals_df = with_running_totals(
        orders, [dimension.key], _SORT_KEYS, prior_sums, group_sums, at_most, stored
    )
    count_exprs = {
        name: f"IF({dimension.key} IS NULL, NULL, {name})"
        for name in {**prior_sums, **group_sums}
    }
    rate_expr = ratio_or_zero(count_exprs[dimension.problems], dimension.orders)
    return with_columns(totals_df, {**count_exprs, dimension.rate: rate_expr})
