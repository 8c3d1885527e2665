"""Tests that validate the learners on held-out data or against their defining equations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector

from ordersentry import Settings
from ordersentry.columns import QUANTITATIVE_FEATURES, TARGET
from ordersentry.kernels import learners
from ordersentry.kernels.learners import Sample, TreeGrower, TreeParams
from ordersentry.modeling import queries
from ordersentry.modeling.classifiers import (
    BOOSTED_PRESETS,
    CLASSIFIERS,
    RandomForestConfig,
    LogisticRegressionConfig,
    TrainingSet,
    fit,
    fit_classifiers,
    build_score_table,
)
from ordersentry.modeling.linear import compute_feature_effects
from ordersentry.plain_sql import inline_dependencies
from tests.support import (
    assert_same_rows,
    collect_by_key,
    pairwise_auc,
    run_sql,
    get_sample_dir,
)


def compute_loss_gradient(
    x: np.ndarray, y: np.ndarray, coefficients, intercept: float
) -> np.ndarray:
    """Return the gradient of the class-balanced log loss with L2 penalty ``0.5 * ||w||^2``."""
    weights = len(y) / (2 * np.bincount(y)[y])
    errors = weights * (np.exp(-np.logaddexp(0, -x @ coefficients - intercept)) - y)
    return np.append(x.T @ errors + coefficients, errors.sum())


def create_sample_from_dense(x: np.ndarray, y: np.ndarray) -> Sample:
    return Sample(y.astype(int), *np.nonzero(x), x[x != 0], x.shape[1])


def create_mixed_features(num_rows: int) -> np.ndarray:
    """Build a matrix of signed numeric (including zeros), one-hot and constant features."""
    rng = np.random.default_rng(0)
    numeric = rng.integers(-4, 5, (num_rows, 3))
    one_hot = np.eye(6)[rng.integers(6, size=num_rows)]
    return np.column_stack([numeric, one_hot, np.ones(num_rows), np.zeros(num_rows)])


def test_logistic_regression_minimizes_regularized_loss(inputs, training_set):
    model = fit(LogisticRegressionConfig(), training_set, seed=0).terms
    rows = inputs.train.collect()
    x = np.array([row.features.toArray() for row in rows])
    y = np.array([r[TARGET] for r in rows])
    assert (
        np.abs(compute_loss_gradient(x, y, model.coefficients, model.intercept)).max()
        < 1e-5
    )


def test_logistic_regression_converges_above_exact_hessian_limit(monkeypatch):
    monkeypatch.setattr(learners, "_EXACT_CURVATURE_INPUTS", 3)
    x = create_mixed_features(200)
    y = (x[:, 0] + 3 * x[:, 5] > 1).astype(int)
    model = learners.fit_logistic(create_sample_from_dense(x, y), 1000, 1e-6)
    assert (
        np.abs(compute_loss_gradient(x, y, model.coefficients, model.intercept)).max()
        < 1e-5
    )


def test_tree_selects_best_split_at_every_node():
    x = create_mixed_features(300)
    rng = np.random.default_rng(1)
    weights = rng.uniform(0.5, 2, 300) * (rng.random(300) < 0.8)
    weighted_targets = weights * (rng.normal(size=300) + x[:, 4] - (x[:, 1] < 0))
    params = TreeParams(
        4, min_leaf_rows=7, min_leaf_weight=10, l1_penalty=0.5, l2_penalty=2.0
    )

    def compute_leaf_value(mask):
        total = weighted_targets[mask].sum()
        return np.sign(total) * max(abs(total) - 0.5, 0) / (weights[mask].sum() + 2.0)

    def score_split(child_masks):
        return sum(
            compute_leaf_value(mask) ** 2 * (weights[mask].sum() + 2.0)
            for mask in child_masks
        )

    def predict_brute_force(mask, depth):
        splits = [
            (mask & (c <= v), mask & (c > v))
            for c in x.T
            for v in np.unique(c)
            if depth
        ]
        valid_splits = [
            s for s in splits if all(m.sum() >= 7 and weights[m].sum() >= 10 for m in s)
        ]
        best_split = max([[mask], *valid_splits], key=score_split)
        if len(best_split) == 1:
            return mask * compute_leaf_value(mask)
        return sum(
            predict_brute_force(child_mask, depth - 1) for child_mask in best_split
        )

    grower = TreeGrower(create_sample_from_dense(x, np.zeros(300)))
    tree, output = grower.grow(
        weighted_targets, weights, params, lambda _: np.ones(len(grower.slots), bool)
    )
    np.testing.assert_allclose(
        output * (weights > 0), predict_brute_force(weights > 0, 4)
    )
    np.testing.assert_allclose(tree.output(x), output)
    assert tree.expected_output == pytest.approx(np.average(output, weights=weights))


@pytest.mark.parametrize("query", [queries.train_logistic, queries.train_random_forest])
def test_models_rank_held_out_positives_higher(spark, inputs, query):
    scores_pdf = query(spark, get_sample_dir("sf0.01")).toPandas()
    test_pdf = scores_pdf[scores_pdf.dataset == "test"]
    assert set(test_pdf.order_id) == {
        row.order_id for row in inputs.test.select("order_id").collect()
    }
    assert scores_pdf.order_id.is_unique and len(scores_pdf) == inputs.rows.count()
    assert scores_pdf.risk_probability.between(0, 1).all()
    assert (scores_pdf.prediction == (scores_pdf.risk_probability >= 0.5)).all()
    assert pairwise_auc(test_pdf[TARGET], test_pdf.risk_probability) > 0.68


def test_boosted_presets_exceed_minimum_auc(spark, inputs):
    scores_pdf = queries.train_boosted_trees(spark, get_sample_dir("sf0.01")).toPandas()
    order_counts = scores_pdf.groupby("model_name").order_id.nunique().to_dict()
    assert order_counts == dict.fromkeys(BOOSTED_PRESETS, inputs.rows.count())
    for _, test_pdf in scores_pdf[scores_pdf.dataset == "test"].groupby("model_name"):
        assert pairwise_auc(test_pdf[TARGET], test_pdf.risk_probability) > 0.6


def test_fit_is_independent_of_row_order(inputs, training_set):
    config = RandomForestConfig(tree_count=3)
    shuffled_set = TrainingSet.of(inputs.train.repartition(7))
    first, second = (
        {"m": fit(config, train, 42)} for train in (training_set, shuffled_set)
    )
    assert_same_rows(
        *(
            build_score_table(inputs.test, models, "order_id")
            for models in (first, second)
        )
    )


def create_noise_df(spark, num_rows: int):
    """Create random dense features that are independent of the target, with 10% positive labels."""
    df = spark.range(num_rows).selectExpr(
        "string(id) AS order_id",
        f"int(id % 10 = 0) AS {TARGET}",
        "array(rand(1), rand(2), rand(3)) AS x",
    )
    return df.withColumn("features", array_to_vector("x"))


def test_forest_grows_deep_trees_on_large_dataset(spark):
    trees = fit(
        RandomForestConfig(tree_count=2),
        TrainingSet.of(create_noise_df(spark, 8000)),
        42,
    ).terms
    nodes = trees.roots
    for _ in range(12):
        nodes = np.setdiff1d([trees.left[nodes], trees.right[nodes]], [-1])
    assert len(nodes)


def test_training_sample_is_bounded_stratified_and_deterministic(spark):
    df = create_noise_df(spark, 5000)
    settings = Settings(max_fit_rows=200)
    training_sets = [
        TrainingSet.of(input_df, settings=settings)
        for input_df in (df, df.repartition(3))
    ]
    first, second = (Sample(*train.sample.value) for train in training_sets)
    assert np.bincount(first.labels).tolist() == [180, 20]
    np.testing.assert_array_equal(first.values, second.values)
    assert (
        build_score_table(
            df, {"m": fit(LogisticRegressionConfig(), training_sets[0], 0)}
        ).count()
        == 5000
    )


def test_classifiers_handle_single_class_data(spark):
    negatives_df = create_noise_df(spark, 30).where(f"{TARGET} = 0")
    scores_pdf = build_score_table(
        negatives_df, fit_classifiers(CLASSIFIERS, TrainingSet.of(negatives_df), 42)
    ).toPandas()
    assert scores_pdf.y_proba.between(0, 0.01).all()


def test_rejects_empty_training_set(inputs):
    with pytest.raises(ValueError, match="no training rows"):
        TrainingSet.of(inputs.train.limit(0))


def assert_minimizes_loss(
    effects_df, train_pdf: pd.DataFrame, feature_names: list[str]
) -> None:
    terms = collect_by_key(effects_df, "term")
    x = train_pdf[feature_names].fillna(0).to_numpy()
    coefficients = np.array([terms[name].coefficient for name in feature_names])
    intercept = terms["intercept"].coefficient
    gradient = compute_loss_gradient(
        x, train_pdf[TARGET].to_numpy(), coefficients, intercept
    )
    assert np.abs(gradient).max() < 1e-4
    assert (
        len(terms) == len(feature_names) + 1 and terms["intercept"].importance is None
    )
    importances = np.abs(coefficients * (x - x.mean(axis=0))).mean(axis=0)
    assert [terms[name].importance for name in feature_names] == pytest.approx(
        importances
    )
    assert [terms[name].odds_ratio for name in feature_names] == pytest.approx(
        np.exp(coefficients)
    )


def test_linear_effects_handle_collinearity_separation_and_outliers(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"a": rng.normal(size=300), "b": rng.normal(size=300), "none": np.nan}
    )
    pdf = pdf.assign(total=pdf.a + pdf.b, spike=[900.0] + [0.0] * 299)
    pdf[TARGET] = (pdf.a > 1).astype("int32")
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    feature_names = list(pdf)[:-1]
    assert_minimizes_loss(
        compute_feature_effects(df, feature_names), pdf, feature_names
    )
    assert compute_feature_effects(df.where(f"{TARGET} = 0"), feature_names).isEmpty()


def test_linear_effects_minimize_loss_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.01")
    scaled_train_sql = inline_dependencies(
        "-- uses: impute_and_scale, labelled\n"
        "SELECT * FROM impute_and_scale JOIN labelled USING (order_id) WHERE is_training"
    )
    effects_df = queries.fit_linear_risk_model(spark, data_dir)
    assert_minimizes_loss(
        effects_df,
        run_sql(data_dir, scaled_train_sql).to_pandas(),
        list(QUANTITATIVE_FEATURES),
    )
