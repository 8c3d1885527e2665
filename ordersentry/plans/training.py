"""The training stages: tune, benchmark, validate and explain."""

import logging
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame

from ordersentry.evaluation.comparison import MODEL, compare_models, fold_summary
from ordersentry.evaluation.ranking import DEFAULT_THRESHOLD
from ordersentry.evaluation.thresholds import select_best_thresholds, threshold_sweep
from ordersentry.functions.sql import literal, alias_expressions, union_all
from ordersentry.modeling.classifiers import (
    CLASSIFIERS,
    GradientBoostingConfig,
    ClassifierConfig,
    Model,
    TrainingSet,
    fit,
    fit_classifiers,
    build_score_table,
)
from ordersentry.modeling.explain import Explainer
from ordersentry.modeling.inputs import ModelInputs
from ordersentry.modeling.preprocessing import Preprocessing
from ordersentry.modeling.tuning import (
    TUNED_SETTINGS,
    SearchSpace,
    search,
    validation_split,
)
from ordersentry.modeling.validation import cross_validate
from ordersentry.orders.labels import get_label_policy
from ordersentry.plans.data import feature_names
from ordersentry.serving.model import RiskModel
from ordersentry.session import WIDE_TABLE_CONF, run_concurrently, default_settings
from ordersentry.settings import Settings
from ordersentry.sources.storage import read_bytes, scratch_scope, write_bytes
from ordersentry.sources.workspace import Workspace

logger = logging.getLogger(__name__)

BASELINE_MODEL = "logistic_regression"
TUNED_MODEL = "boosted_weighted"
EXPLAINED_MODEL = "gradient_boosting"
FOREST_MODEL = "random_forest"

TEST_METRICS = {
    "test_rows": "tp + fp + fn + tn",
    "test_problems": "tp + fn",
    "best_threshold": "threshold_percent / 100D",
}

Classifiers = Mapping[str, ClassifierConfig]


def find_best_f2_threshold(model: Model, holdout_df: DataFrame) -> float:
    """Return the lowest threshold that maximizes F2 on the holdout set, or 0.5 if it is empty."""
    sweep_df = threshold_sweep(build_score_table(holdout_df, {"model": model}), [MODEL])
    best_row = select_best_thresholds(sweep_df, [MODEL], ["f2"]).first()
    return best_row.threshold_percent / 100 if best_row else DEFAULT_THRESHOLD


def train_and_save(
    features_df: DataFrame,
    workspace: Workspace,
    model_name: str = BASELINE_MODEL,
    settings: Settings = Settings(),
    version: str | None = None,
) -> ModelInputs:
    """Train a single classifier and save it with the threshold that maximizes test F2."""
    with default_settings(features_df.sparkSession, WIDE_TABLE_CONF):
        inputs = ModelInputs.prepare(features_df, settings)
        model = fit(CLASSIFIERS[model_name], inputs.training_set, settings.seed)
        threshold = find_best_f2_threshold(model, inputs.light.test)
    risk_model = RiskModel(
        model_name,
        inputs.preprocessing,
        model,
        threshold,
        get_label_policy(features_df),
        version,
    )
    risk_model.save(workspace)
    return inputs


@scratch_scope()
def tune(
    workspace: Workspace,
    settings: Settings = Settings(),
    search_space: SearchSpace = SearchSpace(),
) -> DataFrame:
    """Run the hyperparameter search; save all trials, and the best parameters for the benchmark."""
    workspace.require(tables=["train", "train_full", "test"])
    train_df = workspace.table("train")
    holdout_df = workspace.table("test")
    if settings.tune_on == "validation":
        train_df, holdout_df = validation_split(
            train_df, workspace.table("train_full"), settings
        )
    trials_df = search(
        TrainingSet.of(train_df, settings=settings), holdout_df, settings, search_space
    )
    with workspace.stage("tune"):
        trials_df = workspace.write_table("trials", trials_df)
        best_trial = trials_df.filter("is_best").select(*TUNED_SETTINGS).first()
        workspace.write_document("best_trial", best_trial.asDict())
    return trials_df


def with_tuned_settings(
    workspace: Workspace, classifiers: Classifiers = CLASSIFIERS
) -> Classifiers:
    """Return the classifiers with ``TUNED_MODEL`` configured from the best saved trial, if any."""
    if not workspace.has_document("best_trial"):
        logger.warning(
            "No tuning result is stored, so %s keeps its preset", TUNED_MODEL
        )
        return classifiers
    return {
        **classifiers,
        TUNED_MODEL: GradientBoostingConfig(**workspace.document("best_trial")),
    }


def _build_fit_config(classifier: ClassifierConfig, settings: Settings) -> dict:
    """Return all parameters that determine a fitted model, excluding the training data."""
    return asdict(classifier) | {
        "seed": settings.seed,
        "max_fit_rows": settings.max_fit_rows,
    }


def _save_forest(workspace: Workspace, forest: Model, fit_config: dict) -> None:
    path = workspace.model_path("benchmark_forest.npz")
    write_bytes(workspace.spark, path, forest.stored)
    metadata = {"recipe": fit_config, "in_log_odds": forest.in_log_odds}
    workspace.write_document("benchmark_forest", metadata)


def _load_or_fit_forest(
    workspace: Workspace, classifier: ClassifierConfig, settings: Settings
) -> Model:
    """Load the benchmark's forest for this training data if its config matches; otherwise refit."""
    if workspace.has_document("benchmark_forest"):
        metadata = workspace.document("benchmark_forest")
        if metadata["recipe"] == _build_fit_config(classifier, settings):
            model_bytes = read_bytes(
                workspace.spark, workspace.model_path("benchmark_forest.npz")
            )
            return Model(model_bytes, metadata["in_log_odds"])
    training_set = TrainingSet.of(workspace.table("train"), settings=settings)
    return fit(classifier, training_set, settings.seed)


@scratch_scope()
def benchmark(
    workspace: Workspace,
    settings: Settings = Settings(),
    classifiers: Classifiers = CLASSIFIERS,
) -> DataFrame:
    """Fit the classifiers, tune their thresholds, rank them and save the best for scoring."""
    workspace.require(tables=["train", "test"], documents=["preprocessing"])
    if workspace.table("test").isEmpty():
        raise ValueError("There are no test rows to compare the models on")
    preprocessing_doc = workspace.document("preprocessing")
    preprocessing = Preprocessing.from_document(preprocessing_doc)
    training_set = TrainingSet.of(workspace.table("train"), settings=settings)
    models = fit_classifiers(classifiers, training_set, settings.seed)

    train_test_df = union_all(
        workspace.table(split).selectExpr("*", f"{literal(split)} AS dataset")
        for split in ("train", "test")
    )
    scores_df = workspace.write_table(
        "benchmark_scores", build_score_table(train_test_df, models, "dataset")
    )
    comparison_df = compare_models(scores_df, scores_df.count()).selectExpr(
        MODEL,
        *alias_expressions(TEST_METRICS),
        f"* EXCEPT ({MODEL}, threshold_percent)",
    )
    with workspace.stage("benchmark"):
        results_df = workspace.write_table("benchmark", comparison_df)
        ranked_df = results_df.orderBy("model_rank")
        best_metrics_df = results_df.filter("model_rank = 1")
        name, threshold = best_metrics_df.select(MODEL, "best_threshold").first()
        best_model = RiskModel(
            name,
            preprocessing,
            models[name],
            threshold,
            preprocessing_doc["label_policy"],
        )
        feature_names_df = feature_names(workspace, preprocessing.slot_names)
        jobs = [
            lambda: best_model.save(workspace),
            lambda: workspace.write_report(
                "benchmark", ranked_df.drop("at_default", "on_train")
            ),
            lambda: workspace.write_report("model_feature_names", feature_names_df),
            lambda: workspace.write_json_report("model_details", ranked_df),
            lambda: workspace.write_json_report("best_model_metrics", best_metrics_df),
        ]
        run_concurrently(workspace.spark, jobs)
        if FOREST_MODEL in models:
            _save_forest(
                workspace,
                models[FOREST_MODEL],
                _build_fit_config(classifiers[FOREST_MODEL], settings),
            )
        else:
            workspace.write_document("benchmark_forest", {"recipe": None})
    return results_df


@scratch_scope()
def validate(
    workspace: Workspace,
    settings: Settings = Settings(),
    classifiers: Classifiers = CLASSIFIERS,
) -> DataFrame:
    """Cross-validate on the training set at its original class ratio; save metrics and summary."""
    fold_metrics_df = cross_validate(
        workspace.table("train_full"), classifiers, settings
    )
    fold_metrics_df = workspace.write_table("fold_metrics", fold_metrics_df)
    workspace.write_report(
        "cross_validation", fold_summary(fold_metrics_df).orderBy(MODEL)
    )
    return fold_metrics_df


@scratch_scope()
def explain(
    workspace: Workspace,
    settings: Settings = Settings(),
    classifiers: Classifiers = CLASSIFIERS,
) -> DataFrame:
    """Compute and save the random forest's feature importance ranking."""
    workspace.require(tables=["train"], documents=["preprocessing"])
    preprocessing = Preprocessing.from_document(workspace.document("preprocessing"))
    train_df = workspace.table("train")
    forest = _load_or_fit_forest(workspace, classifiers[FOREST_MODEL], settings)
    importance_df = (
        Explainer(forest, preprocessing).feature_importance(train_df).drop("row_count")
    )
    with workspace.stage("explain"):
        importance_df = workspace.write_table("feature_importance", importance_df)
        workspace.write_report(
            "feature_importance", importance_df.orderBy("importance_rank")
        )
    return importance_df
