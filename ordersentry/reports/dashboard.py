"""KPIs and top-N rankings for the executive dashboard, each computed in a single pass."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ordersentry.columns import TARGET
from ordersentry.functions.numbers import percent, ratio
from ordersentry.functions.sql import (
    aggregate,
    posexplode_cells,
    with_columns,
    literal_at,
    literal,
)
from ordersentry.functions.text import display_name
from ordersentry.orders.facts import UNKNOWN_CATEGORY
from ordersentry.reports.segments import MIN_RANKED_ORDERS
from ordersentry.sources.storage import create_local_dataframe

SEGMENT_FACTS = ("main_product_category", "customer_state", "main_seller_id")
MIN_STATE_ORDERS = 50

# Per dimension: the segment expression and the minimum order count for a segment to be listed.
TOP_LIST_DIMENSIONS = {
    "category": (f"nullif(main_product_category, {literal(UNKNOWN_CATEGORY)})", 50),
    "state": ("customer_state", MIN_STATE_ORDERS),
    "seller": ("main_seller_id", 20),
}
BRIEFING_DIMENSIONS = {
    "overall": ("'all'", 0),
    "category": ("main_product_category", 50),
    "state": ("customer_state", 0),
    "seller": ("main_seller_id", 20),
}
CHART_DIMENSIONS = {
    "category": ("main_product_category", MIN_RANKED_ORDERS),
    "state": ("customer_state", MIN_RANKED_ORDERS),
}

_RANKED_COLUMNS = ("dimension", "risk_rank", "segment", "total_orders", "risk_rate")

Dimensions = Mapping[str, tuple[str, int]]


def _aggregate_segments(
    orders: DataFrame, dimensions: Dimensions, keep_null: bool = False
) -> DataFrame:
    unpivot_expr = posexplode_cells(
        (segment for segment, _ in dimensions.values()), "string"
    )
    segments_df = orders.selectExpr(
        unpivot_expr, "1 AS orders", f"{TARGET} AS problems"
    )
    return segments_df if keep_null else segments_df.filter("value IS NOT NULL")


def _rank_riskiest_segments(
    segments_df: DataFrame, dimensions: Dimensions, top: int
) -> DataFrame:
    totals_df = aggregate(
        segments_df.groupBy("slot", "value"),
        {"total_orders": "sum(orders)", "problems": "sum(problems)"},
    )
    min_orders_expr = literal_at(
        (min_orders for _, min_orders in dimensions.values()), "slot", "int"
    )
    rates_df = totals_df.filter(f"total_orders >= {min_orders_expr}").selectExpr(
        f"{literal_at(dimensions, 'slot')} AS dimension",
        "value AS segment",
        "total_orders",
        "problems",
        f"{ratio('problems', 'total_orders')} AS risk_rate",
    )
    # Spark applies the top-N limit within each partition before the window's shuffle.
    rank_expr = "row_number() OVER (PARTITION BY dimension ORDER BY risk_rate DESC, segment NULLS LAST)"
    return with_columns(rates_df, {"risk_rank": rank_expr}).filter(
        f"risk_rank <= {top}"
    )


def top_risky_segments(orders: DataFrame, top: int = 10) -> DataFrame:
    """Return the riskiest known categories, customer states and sellers, formatted for display."""
    ranked_df = _rank_riskiest_segments(
        _aggregate_segments(orders, TOP_LIST_DIMENSIONS), TOP_LIST_DIMENSIONS, top
    )
    return ranked_df.selectExpr(
        "dimension",
        "risk_rank",
        "segment",
        f"IF(dimension = 'category', {display_name('segment')}, segment) AS display_name",
        "total_orders",
        f"{percent('problems', 'total_orders')} AS risk_percentage",
    )


def build_risk_briefing(orders: DataFrame, top: int = 5) -> DataFrame:
    """Return the overall order count and problem rate, plus the riskiest segments per dimension.

    The overall row is present even when ``orders`` is empty.
    """
    segments_df = _aggregate_segments(orders, BRIEFING_DIMENSIONS)
    placeholder_df = create_local_dataframe(
        orders.sparkSession,
        [(0, "all", 0, 0)],
        "slot int, value string, orders int, problems int",
    )
    ranked_df = _rank_riskiest_segments(
        segments_df.unionByName(placeholder_df), BRIEFING_DIMENSIONS, top
    )
    return ranked_df.select(*_RANKED_COLUMNS)


def build_top_risk_chart(orders: DataFrame, top: int = 15) -> DataFrame:
    """Return the top rows of the category and state risk reports, including unknown values."""
    segments_df = _aggregate_segments(orders, CHART_DIMENSIONS, keep_null=True)
    return _rank_riskiest_segments(segments_df, CHART_DIMENSIONS, top).select(
        *_RANKED_COLUMNS
    )


def compute_headline_metrics(orders: DataFrame) -> DataFrame:
    """Compute the dashboard KPIs.

    These are the order counts, problem rate, mean freight ratio, mean estimated delivery days
    and riskiest state.
    """
    state_totals_df = aggregate(
        orders.groupBy("customer_state"),
        {
            "orders": "count(*)",
            "problems": f"sum({TARGET})",
            "freight": "sum(freight_ratio)",
            "days": "sum(estimated_delivery_days)",
            "quoted": "count(estimated_delivery_days)",
        },
    )
    is_eligible = f"orders >= {MIN_STATE_ORDERS} AND customer_state IS NOT NULL"
    sort_key = f"IF({is_eligible}, struct(-problems / orders, customer_state), NULL)"
    return aggregate(
        state_totals_df,
        {
            "total_orders": "coalesce(sum(orders), 0)",
            "problematic_orders": "coalesce(sum(problems), 0)",
            "risky_order_rate": ratio("sum(problems)", "sum(orders)"),
            "avg_freight_ratio": ratio("sum(freight)", "sum(orders)"),
            "avg_estimated_delivery_days": ratio("sum(days)", "sum(quoted)"),
            "top_risky_state": f"min({sort_key}).customer_state",
        },
    )
