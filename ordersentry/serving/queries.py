"""Scoring and monitoring queries over a directory of Parquet exports.

Jobs that persist results write to ``output_dir``, or to a scratch directory if it is not set.
Jobs that need a model first train and save the logistic baseline there.
"""

from pyspark.sql import DataFrame, SparkSession

from ordersentry.columns import MODEL_FEATURES, ORDER_ID, PURCHASE_TIME, TARGET
from ordersentry.functions.sql import with_columns
from ordersentry.functions.times import time_literal
from ordersentry.orders.features import (
    select_modeling_rows,
    build_order_columns,
    build_scoreable_orders,
)
from ordersentry.orders.labels import build_labelled_orders
from ordersentry.plans.training import EXPLAINED_MODEL, train_and_save
from ordersentry.serving import monitoring, reasons, requests, scoring
from ordersentry.settings import Settings
from ordersentry.sources.shop import Shop
from ordersentry.sources.storage import read_table
from ordersentry.sources.workspace import Workspace

# Maps each model version to its training cutoff, which is also the date it starts serving.
RELEASES = {"1.0.0": "2018-06-01", "2.0.0": "2018-09-01"}


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_logs")


def _load_scoreable_orders(
    spark: SparkSession, data_dir: str, reused: bool = True
) -> DataFrame:
    shop = Shop.from_parquet(spark, data_dir)
    return build_scoreable_orders(
        shop, reused=reused, feature_set=Settings().feature_set
    )


def _load_rule_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_order_columns(
        Shop.from_parquet(spark, data_dir), [ORDER_ID, TARGET, *reasons.INPUT_COLUMNS]
    )


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate requests against the model features and quarantine invalid ones with reasons."""
    raw_requests_df = read_table(spark, data_dir, "score_requests")
    validated_df = scoring.triage_requests(
        raw_requests_df, MODEL_FEATURES, Workspace(spark, output_dir)
    )
    return validated_df.select(
        "request_id", "deliveries", "status", "missing_columns", "extra_columns"
    )


def export_request_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each modelling order's features as the JSON body of a scoring request."""
    modeling_df = select_modeling_rows(
        _load_scoreable_orders(spark, data_dir, reused=False)
    )
    return requests.build_request_payloads(modeling_df, MODEL_FEATURES, ORDER_ID)


def incomplete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled orders that need imputation to be scored, listing their null features."""
    features_df = _load_scoreable_orders(spark, data_dir, reused=False)
    _, incomplete_df = requests.split_by_completeness(features_df, MODEL_FEATURES)
    return incomplete_df.select(ORDER_ID, "null_features")


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operational risk rules that each labelled order triggers."""
    return reasons.evaluate_rules(_load_rule_inputs(spark, data_dir))


def risk_rule_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged order count, problem rate and lift for each operational rule."""
    return reasons.compute_rule_hit_rates(_load_rule_inputs(spark, data_dir))


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's risk level and action under the service and dashboard policies."""
    return monitoring.assign_tiers(_read_prediction_log(spark, data_dir))


def tier_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction count, share and recommended action for each policy and risk level."""
    return monitoring.tier_workload(_read_prediction_log(spark, data_dir))


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 predictions with their input, decision, risk level and action."""
    return monitoring.get_recent_predictions(_read_prediction_log(spark, data_dir))


def prediction_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, mean risk and high-risk count for the full log and its latest 50 rows."""
    return monitoring.compute_log_metrics(_read_prediction_log(spark, data_dir))


def live_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate served predictions against actual order outcomes, per model version and month."""
    labelled_df = build_labelled_orders(Shop.from_parquet(spark, data_dir))
    return monitoring.compute_realised_performance(
        _read_prediction_log(spark, data_dir), labelled_df
    )
