"""Prediction log monitoring: risk tiers, recent activity, workload and realised performance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersentry.columns import ORDER_ID, TARGET
from ordersentry.functions.confusion import METRICS, confusion_counts
from ordersentry.functions.numbers import ratio
from ordersentry.functions.sql import (
    aggregate,
    explode_rows,
    with_columns,
    double_literal,
    literal,
    alias_expressions,
    is_in,
)
from ordersentry.functions.tiers import (
    HIGH_RISK,
    POLICIES,
    decision_label,
    recommended_action,
    risk_level,
)
from ordersentry.functions.times import calendar_month

RECENT_ROWS = 50

LOG_METRICS = {
    "total_predictions": "count(*)",
    "avg_risk_percent": "100 * avg(risk_probability)",
    "high_risk_count": f"count_if(risk_probability >= {double_literal(HIGH_RISK)})",
}


def assign_tiers(log_df: DataFrame) -> DataFrame:
    """Return each log entry's risk level and recommended action under every tier policy."""
    tier_exprs = {}
    for policy in POLICIES:
        tier_exprs[f"{policy}_level"] = risk_level("risk_probability", policy)
        tier_exprs[f"{policy}_action"] = recommended_action("risk_probability", policy)
    return log_df.selectExpr(
        "log_id", "risk_probability", *alias_expressions(tier_exprs)
    )


def tier_workload(log_df: DataFrame) -> DataFrame:
    """Return the prediction count, share and recommended action for each policy and risk level."""
    count_exprs = {"entries": "count(*)"}
    row_exprs = []
    for policy, policy_tiers in POLICIES.items():
        for tier in policy_tiers:
            count_column = f"{policy}_{tier.level}"
            level_expr = risk_level("risk_probability", policy)
            count_exprs[count_column] = (
                f"count_if({level_expr} = {literal(tier.level)})"
            )
            row_exprs.append(
                {
                    "policy": literal(policy),
                    "risk_level": literal(tier.level),
                    "from_probability": double_literal(tier.floor),
                    "recommended_action": literal(tier.action),
                    "prediction_count": count_column,
                    "share": ratio(count_column, "entries"),
                }
            )
    return aggregate(log_df, count_exprs).selectExpr(explode_rows(row_exprs))


def _get_latest_entries(log_df: DataFrame, limit: int) -> DataFrame:
    return log_df.orderBy(F.desc("created_at"), F.desc("log_id")).limit(limit)


def get_recent_predictions(log_df: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Return the latest log entries, newest first, with their decision, risk level and action."""
    # Collect the ids first so the scan of the large input_data column can skip most row groups.
    log_ids = [
        row.log_id
        for row in _get_latest_entries(log_df, limit).select("log_id").collect()
    ]
    return log_df.filter(is_in("log_id", log_ids)).selectExpr(
        "log_id",
        "row_number() OVER (ORDER BY created_at DESC, log_id DESC) AS recency_rank",
        "created_at",
        "input_data",
        "risk_probability",
        "prediction",
        f"{decision_label('prediction')} AS decision",
        f"{risk_level('risk_probability')} AS risk_level",
        f"{recommended_action('risk_probability')} AS recommended_action",
    )


def compute_log_metrics(log_df: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Compute volume, mean risk and high-risk count for the full log and its latest entries."""
    overall_df = aggregate(log_df, {"scope": "'all'", **LOG_METRICS})
    recent_df = aggregate(
        _get_latest_entries(log_df, limit),
        {"scope": literal(f"latest_{limit}"), **LOG_METRICS},
    )
    return overall_df.unionByName(recent_df)


def with_outcomes(log_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Add each entry's target (null if unknown) and ``outcome``: tp, fp, fn, tn or unresolved."""
    # Null join keys would all hash to one partition, so those rows bypass the join to avoid skew.
    targets_df = labelled_df.select(ORDER_ID, TARGET)
    joined_df = log_df.filter(f"{ORDER_ID} IS NOT NULL").join(
        targets_df, ORDER_ID, "left"
    )
    entries_df = joined_df.unionByName(
        log_df.filter(f"{ORDER_ID} IS NULL"), allowMissingColumns=True
    )
    outcome_expr = (
        f"IF(prediction = {TARGET}, 't', 'f') || IF(prediction = 1, 'p', 'n')"
    )
    return with_columns(
        entries_df, {"outcome": f"IF({TARGET} IS NULL, 'unresolved', {outcome_expr})"}
    )


def compute_realised_performance(
    log_df: DataFrame, labelled_df: DataFrame
) -> DataFrame:
    """Evaluate served predictions against actual order outcomes, per model version and month."""
    entries_df = log_df.selectExpr(
        ORDER_ID,
        "model_version",
        f"{calendar_month('created_at')} AS log_month",
        "prediction",
    )
    outcomes_df = with_outcomes(entries_df, labelled_df)
    count_exprs = {
        "prediction_count": "count(*)",
        "resolved_count": f"count({TARGET})",
        **confusion_counts(f"{TARGET} = 1", "prediction = 1"),
    }
    counts_df = aggregate(
        outcomes_df.groupBy("model_version", "log_month"), count_exprs
    )
    return with_columns(counts_df, METRICS).drop("accuracy")
