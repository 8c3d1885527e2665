"""Rule-based reason codes that explain an order's risk to the operations team."""

from pyspark.sql import DataFrame

from ordersentry.columns import ORDER_ID, TARGET
from ordersentry.functions.numbers import ratio, round_for_comparison
from ordersentry.functions.sql import aggregate, explode_rows, flag, literal
from ordersentry.functions.text import join_matching_names

RULES = {
    "high_freight_ratio": f"{round_for_comparison('freight_ratio')} >= 0.35D",
    "long_delivery": "estimated_delivery_days >= 10",
    "seller_history": "seller_historical_problem_rate >= 0.10D",
    "category_history": "category_historical_problem_rate >= 0.10D",
    "multi_seller": "seller_count > 1",
    "many_payments": "payment_count > 3",
}
INPUT_COLUMNS = (
    "freight_ratio",
    "estimated_delivery_days",
    "seller_historical_problem_rate",
    "category_historical_problem_rate",
    "seller_count",
    "payment_count",
)


def evaluate_rules(orders_df: DataFrame) -> DataFrame:
    """Return the names and count of the rules each order triggers; nulls never trigger a rule."""
    return orders_df.selectExpr(
        ORDER_ID,
        f"{join_matching_names(RULES)} AS drivers",
        f"{' + '.join(map(flag, RULES.values()))} AS driver_count",
    )


def compute_rule_hit_rates(orders_df: DataFrame) -> DataFrame:
    """Compute each rule's flagged order count, problem rate and lift over the overall rate."""
    agg_exprs = {"overall_rate": f"avg({TARGET})"}
    row_exprs = []
    for name, condition in RULES.items():
        agg_exprs[f"orders_{name}"] = f"count_if({condition})"
        agg_exprs[f"rate_{name}"] = f"avg(IF({condition}, {TARGET}, NULL))"
        row_exprs.append(
            {
                "rule": literal(name),
                "order_count": f"orders_{name}",
                "problematic_rate": f"rate_{name}",
                "lift": ratio(f"rate_{name}", "overall_rate"),
            }
        )
    return aggregate(orders_df, agg_exprs).selectExpr(explode_rows(row_exprs))
