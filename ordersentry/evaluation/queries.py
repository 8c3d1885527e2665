"""Evaluation queries over the scores stored in ``<data_dir>/model_scores.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ordersentry.evaluation import comparison, ranking, thresholds
from ordersentry.evaluation.comparison import MODEL
from ordersentry.sources.storage import read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _load_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir).filter("dataset = 'test'")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and metrics at 0.5, ROC-AUC and PR-AUC per model and dataset."""
    scores = _scores(spark, data_dir)
    return ranking.score_metrics(scores, [MODEL, "dataset"], at_most=scores.count())


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC and average precision per model and dataset without sorting the scores."""
    return ranking.estimate_ranking_metrics(
        _scores(spark, data_dir), [MODEL, "dataset"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test precision, recall, F1 and support per class, with averages."""
    return comparison.classification_report(_load_test_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test metrics at the 81 thresholds from 0.10 to 0.90."""
    return thresholds.threshold_sweep(_load_test_scores(spark, data_dir), [MODEL])


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's best threshold for F2, and for F1 subject to recall of at least 0.70."""
    return thresholds.select_best_thresholds(
        threshold_sweep(spark, data_dir), [MODEL]
    ).drop("accuracy")


def overfit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train minus test metrics at each model's tuned threshold and flag overfitting."""
    scores = _scores(spark, data_dir)
    comparison_df = comparison.compare_models(scores, scores.count()).filter(
        "on_train IS NOT NULL"
    )
    return comparison_df.select(
        MODEL, "threshold_percent", *comparison.GAP_COLUMNS, "is_overfit"
    )


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by whether they meet the acceptance target, then by business score."""
    scores = _scores(spark, data_dir)
    comparison_df = comparison.compare_models(
        scores.filter("dataset = 'test'"), scores.count()
    )
    rank_columns = ("business_score", "meets_target", "model_rank")
    return comparison_df.select(
        MODEL, "threshold_percent", "recall", "f1", "pr_auc", *rank_columns
    )


def fold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each model's out-of-fold metrics across folds."""
    scores = _scores(spark, data_dir)
    cv_scores = scores.filter("dataset = 'cv' AND fold IS NOT NULL")
    metrics = ranking.score_metrics(cv_scores, [MODEL, "fold"], at_most=scores.count())
    return comparison.fold_summary(metrics)
