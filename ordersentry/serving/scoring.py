"""Batch jobs that apply the saved model to requests, the feature table and open orders."""

from pyspark.sql import DataFrame

from ordersentry.columns import ORDER_ID, TARGET
from ordersentry.functions.sql import with_columns, literal, is_in, quoted
from ordersentry.modeling.explain import Explainer
from ordersentry.modeling.preprocessing import FEATURES
from ordersentry.operators.running import with_row_number
from ordersentry.orders.labels import IS_OPEN
from ordersentry.serving.model import SCORE_COLUMNS, RiskModel
from ordersentry.serving.requests import (
    IS_ACCEPTED,
    validate_requests,
    with_request_features,
)
from ordersentry.session import WIDE_TABLE_CONF, run_concurrently, default_settings
from ordersentry.sources.storage import materialize, scratch_scope
from ordersentry.sources.workspace import Workspace

PREDICTION_LOG = "prediction_log"
QUARANTINE = "rejected_requests"

# Both tables are partitioned by ranges of about a million request ids, modulo a fixed partition
# count. Partition pruning then limits the duplicate check to the ranges present in the batch.
_ID_RANGE = {"id_range": "int(pmod(shiftright(request_id, 20), 4096))"}
# Requests use their request id as the log id. Order log ids start far lower to avoid collisions.
_FIRST_ORDER_LOG_ID = -(1 << 62)


def triage_requests(
    raw_requests_df: DataFrame, features: list[str], workspace: Workspace
) -> DataFrame:
    """Write deduplicated requests, partitioned by ``outcome`` (accepted or quarantine)."""
    validated_df = validate_requests(raw_requests_df, features)
    outcome_expr = f"IF({IS_ACCEPTED}, 'accepted', 'quarantine') AS outcome"
    return workspace.write_table(
        "checked_requests", validated_df.selectExpr("*", outcome_expr), "outcome"
    )


def _build_log_entries(
    df: DataFrame, model: RiskModel, input_data_expr: str
) -> DataFrame:
    """Score rows that have a ``log_id`` and either an order id or a request id and timestamp."""
    source_types = {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        ORDER_ID: "string",
    }
    null_exprs = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in source_types.items()
        if name not in df.columns
    }
    entries_df = with_columns(model.score(df), null_exprs).selectExpr(
        "log_id",
        *source_types,
        f"{literal(model.version)} AS model_version",
        f"{input_data_expr} AS input_data",
        *SCORE_COLUMNS,
        "convert_timezone('UTC', localtimestamp()) AS created_at",
    )
    return with_columns(entries_df, _ID_RANGE)


@scratch_scope()
def serve_requests(
    raw_requests_df: DataFrame, model: RiskModel, workspace: Workspace
) -> None:
    """Score valid requests, append them to the prediction log and quarantine the rest.

    Both tables are append-only, and requests already in the target table are skipped. The job is
    therefore idempotent: it can be retried after any failure and tolerates late or duplicate
    deliveries.
    """
    validated_df = with_columns(
        materialize(validate_requests(raw_requests_df, model.features)), _ID_RANGE
    )
    id_ranges = validated_df.select("id_range").distinct().collect()
    partition_filter = is_in("id_range", [row.id_range for row in id_ranges])

    def get_new_requests(condition: str, table_name: str) -> DataFrame:
        requests_df = validated_df.filter(condition)
        existing_df = workspace.appended_table(table_name)
        if existing_df is None:
            return requests_df
        return requests_df.join(
            existing_df.filter(partition_filter).select("request_id"),
            "request_id",
            "left_anti",
        )

    def log_predictions() -> None:
        accepted_df = with_request_features(
            get_new_requests(IS_ACCEPTED, PREDICTION_LOG), model.features
        )
        input_data_expr = "get_json_object(request_body, '$.input_data')"
        entries_df = _build_log_entries(
            with_columns(accepted_df, {"log_id": "request_id"}), model, input_data_expr
        )
        workspace.append_table(PREDICTION_LOG, entries_df, *_ID_RANGE)

    def quarantine_rejected() -> None:
        rejected_df = get_new_requests(f"NOT ({IS_ACCEPTED})", QUARANTINE)
        workspace.append_table(QUARANTINE, rejected_df.drop("deliveries"), *_ID_RANGE)

    with default_settings(raw_requests_df.sparkSession, WIDE_TABLE_CONF):
        run_concurrently(
            raw_requests_df.sparkSession, [log_predictions, quarantine_rejected]
        )


@scratch_scope()
def serve_orders(
    features_df: DataFrame, model: RiskModel, workspace: Workspace
) -> None:
    """Score orders and log the predictions by order id, so that outcomes can be joined later.

    Orders already scored by this model version are skipped.
    """
    orders_df = features_df.select(ORDER_ID, *model.features)
    last_log_id = _FIRST_ORDER_LOG_ID
    if (log_df := workspace.appended_table(PREDICTION_LOG)) is not None:
        order_log_df = log_df.filter("id_range IS NULL")
        last_log_id = order_log_df.selectExpr("max(log_id)").first()[0] or last_log_id
        already_scored_df = order_log_df.filter(
            f"model_version = {literal(model.version)}"
        )
        orders_df = orders_df.join(already_scored_df, ORDER_ID, "left_anti")
    numbered_df = with_columns(
        with_row_number(orders_df, "log_id", [ORDER_ID]),
        {"log_id": f"log_id + {last_log_id}L"},
    )
    features_struct = f"struct({', '.join(map(quoted, model.features))})"
    input_data_expr = f"to_json({features_struct}, map('ignoreNullFields', 'false'))"
    workspace.append_table(
        PREDICTION_LOG,
        _build_log_entries(numbered_df, model, input_data_expr),
        *_ID_RANGE,
    )


def read_logged_scores(workspace: Workspace) -> DataFrame:
    """Read each request's scores from the prediction log."""
    log_df = workspace.appended_table(PREDICTION_LOG)
    return log_df.select("request_id", "received_at", *SCORE_COLUMNS)


def score_orders(
    features_df: DataFrame,
    model: RiskModel,
    workspace: Workspace,
    *passthrough_columns: str,
) -> DataFrame:
    """Score every row of a feature table and write the result with ``passthrough_columns``."""
    scored_df = model.score(features_df).select(
        ORDER_ID, TARGET, *passthrough_columns, *SCORE_COLUMNS
    )
    return workspace.write_table("scored_orders", scored_df)


@scratch_scope()
def explain_scores(
    features_df: DataFrame, model: RiskModel, workspace: Workspace
) -> DataFrame:
    """Write the top five feature contributions to each order's score, for any model type."""
    vectors_df = model.preprocessing.transform(features_df, plain=True).select(
        ORDER_ID, FEATURES
    )
    explainer = Explainer(model.classifier, model.preprocessing)
    return workspace.write_table(
        "order_contributions", explainer.top_contributions(vectors_df)
    )


def explain_requests(
    raw_requests_df: DataFrame, model: RiskModel, top_n: int = 5
) -> DataFrame:
    """Return each accepted request's score and its top encoded features by Shapley value."""
    accepted_df = validate_requests(raw_requests_df, model.features).filter(IS_ACCEPTED)
    vectors_df = model.preprocessing.transform(
        with_request_features(accepted_df, model.features)
    )
    vectors_df = vectors_df.select("request_id", "received_at", FEATURES)
    contributions_df = model.shapley.top_contributions(vectors_df, top_n)
    probability_expr = (
        "1 / (1 + exp(-model_output))"
        if model.classifier.in_log_odds
        else "model_output"
    )
    return contributions_df.selectExpr(
        "request_id",
        "contribution_rank AS impact_rank",
        "received_at",
        "feature",
        "feature_value",
        "contribution AS shapley_value",
        "other_contribution AS other_shapley_value",
        "base_value",
        "model_output",
        f"{probability_expr} AS risk_probability",
    )


def rank_features(
    features_df: DataFrame, model: RiskModel, workspace: Workspace
) -> DataFrame:
    """Rank encoded features by mean absolute Shapley value over all rows and write the result."""
    vectors_df = model.preprocessing.transform(features_df, plain=True)
    ranked_df = model.shapley.feature_importance(vectors_df).selectExpr(
        "* EXCEPT (row_count)",
        "importance_rank <= 20 AS is_top_20",
        "row_count AS order_count",
    )
    ranked_df = workspace.write_table("shapley_ranking", ranked_df)
    workspace.write_report("shapley_ranking", ranked_df.orderBy("importance_rank"))
    return ranked_df


@scratch_scope()
def review_queue(
    features_df: DataFrame, model: RiskModel, workspace: Workspace
) -> DataFrame:
    """Score the open orders in a feature table and write them, ranked by descending risk."""
    scored_df = model.score(features_df.filter(IS_OPEN)).select(
        ORDER_ID, "order_status", *SCORE_COLUMNS
    )
    queue_df = with_row_number(
        scored_df, "queue_position", ["-risk_probability", ORDER_ID]
    )
    return workspace.write_table("review_queue", queue_df)
