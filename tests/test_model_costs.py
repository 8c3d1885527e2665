"""Tests for the memory and compute cost of training and scoring. All data is synthetic."""

import tracemalloc

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from ordersentry.columns import TARGET
from ordersentry.kernels.learners import (
    Sample,
    TreeGrower,
    TreeParams,
    fit_boosted,
    fit_forest,
)
from ordersentry.kernels.models import DecisionPaths, SmallTreeScorer, build_scorer
from ordersentry.modeling.classifiers import RandomForestConfig, TrainingSet, fit
from ordersentry.sources.storage import read_bytes, write_bytes


def measure_peak_memory(func):
    """Call ``func`` and return its result and peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def create_random_features_df(spark, num_rows: int, width: int) -> DataFrame:
    features_expr = (
        f"transform(sequence(1, {width}), i -> double(hash(id, i))) AS features"
    )
    df = spark.range(num_rows, numPartitions=2)
    df = df.selectExpr(
        "string(id) AS order_id", f"int(id % 2) AS {TARGET}", features_expr
    )
    return df.withColumn("features", array_to_vector("features"))


def test_driver_does_not_materialize_sample_or_unpacked_forest(spark):
    df = create_random_features_df(spark, 10_000, 30)
    train, sampling_peak_bytes = measure_peak_memory(lambda: TrainingSet.of(df))
    assert sampling_peak_bytes < 10_000 * 30 * 8
    forest, fit_peak_bytes = measure_peak_memory(
        lambda: fit(RandomForestConfig(tree_count=75), train, 1)
    )
    assert len(forest.terms.roots) == 75
    assert fit_peak_bytes < sum(array.nbytes for array in forest.terms)


def test_writes_large_file_in_chunks(spark, tmp_path):
    content = np.random.default_rng(0).bytes(5_000_001)
    path = str(tmp_path / "model")
    _, peak_bytes = measure_peak_memory(lambda: write_bytes(spark, path, content))
    assert peak_bytes < len(content)
    assert read_bytes(spark, path) == content


def create_random_sample(num_rows: int, width: int) -> tuple[np.ndarray, Sample]:
    x = np.random.default_rng(0).integers(-8, 9, (num_rows, width)).astype(float)
    return x, Sample(np.arange(num_rows) % 2, *np.nonzero(x), x[x != 0], width)


def compute_reference_tree_score(trees: DecisionPaths, row: np.ndarray) -> float:
    def find_leaf(node: int) -> int:
        while trees.left[node] >= 0:
            goes_left = row[trees.feature[node]] <= trees.threshold[node]
            node = trees.left[node] if goes_left else trees.right[node]
        return node

    return trees.value[[find_leaf(root) for root in trees.roots]].sum()


def test_traverses_deep_trees_in_batches():
    x, sample = create_random_sample(2000, 4)
    trees = DecisionPaths.joined(
        [fit_forest(sample, [1, 2, 3], 300, TreeParams(None, 5))] * 100
    )
    x[0], x[1] = np.nan, 0.5
    output, peak_bytes = measure_peak_memory(lambda: trees.output(x))
    assert output[:20].tolist() == [
        compute_reference_tree_score(trees, row) for row in x[:20]
    ]
    assert peak_bytes < 3 * 2000 * 300 * 8


def test_tree_grower_does_not_copy_feature_matrix():
    x, sample = create_random_sample(20_000, 50)
    grower = TreeGrower(sample)
    weighted_targets = 1.0 * (x[:, 7] > 2)
    weights = np.ones(len(x))
    feature_mask = np.ones(50, bool)
    (_, output), peak_bytes = measure_peak_memory(
        lambda: grower.grow(
            weighted_targets, weights, TreeParams(2), lambda _: feature_mask
        )
    )
    assert output.tolist() == weighted_targets.tolist()
    assert peak_bytes < x.nbytes


@pytest.mark.parametrize("depth", [0, 1, 4, 7, 20])
def test_scorer_is_selected_by_tree_size_and_matches_reference(depth):
    x, sample = create_random_sample(3000, 6)
    trees = fit_boosted(sample, 1, TreeParams(depth), 12, 0.1, 0.8, 0.8, None)
    x[0], x[1] = np.nan, 0.5
    scorer = build_scorer(trees)
    assert isinstance(scorer, SmallTreeScorer) == (depth <= 7)
    assert scorer.output(x[:50]).tolist() == [
        compute_reference_tree_score(trees, row) for row in x[:50]
    ]
