"""The exploration stage: write all data-quality, label and segment reports as CSV."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersentry.operators.cardinality import classify_columns
from ordersentry.reports import insights, outcomes, profile, segments
from ordersentry.session import map_concurrently, observe_metrics
from ordersentry.sources.storage import create_local_dataframe, scratch_scope
from ordersentry.sources.workspace import Workspace

_PROFILED_TABLES = ("item_level", "order_level", "featured")

# Reports are sorted descending by any of these they contain, then by their first two columns.
_DESCENDING_MEASURES = ("problematic_rate", "missing_ratio", "outlier_ratio")
_CHRONOLOGICAL_REPORTS = ("monthly_problem_rate",)


def _sort_report(name: str, report_df: DataFrame) -> DataFrame:
    measures = (
        []
        if name in _CHRONOLOGICAL_REPORTS
        else [c for c in _DESCENDING_MEASURES if c in report_df.columns]
    )
    return report_df.orderBy(*map(F.desc, measures), *report_df.columns[:2])


@scratch_scope()
def explore(workspace: Workspace) -> DataFrame:
    """Write all reports from the persisted stage tables and return their names and row counts."""
    workspace.require(tables=["labelled", *_PROFILED_TABLES])
    tables = {name: workspace.table(name) for name in _PROFILED_TABLES}
    labelled_df = workspace.table("labelled")
    features_df = tables["featured"]
    order_count = tables["order_level"].count()
    column_groups = classify_columns(features_df)

    report_builders = {
        "outlier_summary": lambda: profile.outlier_summary(features_df, column_groups),
        "correlation_matrix": lambda: profile.correlation_matrix(
            features_df, column_groups
        ),
        "variable_types": lambda: profile.variable_types(features_df),
        "missing_values": lambda: profile.missing_values(tables),
        "rare_categories": lambda: profile.rare_categories(features_df, column_groups),
        "numeric_features_by_target": lambda: insights.features_by_target(features_df),
        "feature_histograms": lambda: insights.feature_histograms(features_df),
        "feature_level_insights": lambda: insights.feature_level_insights(features_df),
        "leakage_column_report": lambda: insights.leakage_report(
            labelled_df, labelled_df.columns, features_df.columns
        ),
        "class_balance": lambda: outcomes.class_balance(labelled_df, order_count),
        "label_signal_counts": lambda: outcomes.signal_counts(labelled_df),
        "delay_bucket_risk": lambda: outcomes.delay_bucket_risk(labelled_df),
        "monthly_problem_rate": lambda: segments.monthly_problem_rate(labelled_df),
        "category_risk": lambda: segments.category_risk(features_df, order_count),
        "payment_type_risk": lambda: segments.payment_type_risk(features_df),
        "customer_state_risk": lambda: segments.customer_state_risk(
            features_df, order_count
        ),
        "seller_risk": lambda: segments.seller_risk(features_df),
    }

    def write_report(name: str) -> tuple[str, int]:
        report_df, observation = observe_metrics(
            _sort_report(name, report_builders[name]()), {"rows": "count(*)"}
        )
        workspace.write_report(name, report_df)
        return name, observation.get["rows"]

    row_counts = map_concurrently(workspace.spark, write_report, report_builders)
    return create_local_dataframe(
        workspace.spark, row_counts, "report string, row_count bigint"
    )
