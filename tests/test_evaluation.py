"""Edge-case tests for ranking metrics and threshold sweeps."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ordersentry.evaluation import queries, ranking, thresholds
from ordersentry.sources.storage import create_local_dataframe
from tests.support import collect_by_key, get_sample_dir

SCHEMA = "model_name string, y_true int, y_proba double"


def test_metrics_match_hand_computed_values(spark):
    scores_df = create_local_dataframe(
        spark, zip("mmmm", [1, 1, 0, 0], [0.9, 0.4, 0.4, 0.1]), SCHEMA
    )
    (row,) = ranking.score_metrics(scores_df, ["model_name"], threshold=0.4).collect()
    assert (row.tp, row.fp, row.fn, row.tn) == (2, 1, 0, 1)
    actual = (row.precision, row.f2, row.roc_auc, row.pr_auc)
    assert actual == pytest.approx((2 / 3, 10 / 11, 0.875, 5 / 6))


def test_score_equal_to_threshold_is_predicted_positive(spark):
    at_threshold = [("m", 1, percent / 100) for percent in range(101)]
    below_threshold = [
        ("m", 0, float(np.nextafter(score, 0))) for _, _, score in at_threshold
    ]
    sweep_df = thresholds.threshold_sweep(
        create_local_dataframe(spark, at_threshold + below_threshold, SCHEMA),
        ["model_name"],
    )
    actual = sorted(
        (row.threshold_percent, row.tp, row.fp) for row in sweep_df.collect()
    )
    assert actual == [
        (percent, 101 - percent, 100 - percent) for percent in range(10, 91)
    ]


def assert_close_to_exact(
    approx_df, exact_df, *keys: str, roc_auc=0.0005, pr_auc=0.002
) -> None:
    approx_by_key = collect_by_key(approx_df, *keys)
    exact_by_key = collect_by_key(exact_df, *keys)
    assert approx_by_key.keys() == exact_by_key.keys()
    for key, exact_row in exact_by_key.items():
        approx_row = approx_by_key[key]
        assert approx_row.positives == exact_row.tp + exact_row.fn
        assert approx_row.negatives == exact_row.fp + exact_row.tn
        assert approx_row.roc_auc == pytest.approx(exact_row.roc_auc, abs=roc_auc)
        assert approx_row.pr_auc == pytest.approx(exact_row.pr_auc, abs=pr_auc)


def test_approx_metrics_handle_tied_clustered_and_single_class_scores(spark):
    rng = np.random.default_rng(9)
    labels = (rng.random(30_000) < 0.4).astype("int32")
    smooth_scores = 1 / (1 + np.exp(-rng.normal(labels, 1)))
    cases = {
        "smooth": (labels, smooth_scores),
        "crowded": (labels, 0.5 + smooth_scores * 1e-9),
        "crowded_beside_a_stray": (labels, np.append(smooth_scores[:-1] * 1e-13, 1e-4)),
        "coarse": (labels, smooth_scores.round(1)),
        "one_big_tie": (
            labels,
            np.where(rng.random(len(labels)) < 0.5, 0.6, smooth_scores),
        ),
        "no_positives": (labels[:50] * 0, smooth_scores[:50]),
        "no_negatives": (labels[:50] * 0 + 1, smooth_scores[:50]),
    }
    scores_pdf = pd.concat(
        pd.DataFrame({"model_name": name, "y_true": y, "y_proba": p})
        for name, (y, p) in cases.items()
    )
    scores_df = spark.createDataFrame(
        pa.Table.from_pandas(scores_pdf, preserve_index=False)
    )
    keys = ["model_name"]
    approx_df = ranking.estimate_ranking_metrics(scores_df, keys)
    assert_close_to_exact(approx_df, ranking.score_metrics(scores_df, keys), *keys)


def test_splits_score_bins_until_error_bound_is_met(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SCORE_BANDS", 8)
    rng = np.random.default_rng(4)
    rows = [
        ("m", int(rng.random() < score), float(score**3)) for score in rng.random(3000)
    ]
    scores_df = create_local_dataframe(spark, rows, SCHEMA)
    keys = ["model_name"]
    approx_df = ranking.estimate_ranking_metrics(scores_df, keys)
    exact_df = ranking.score_metrics(scores_df, keys)
    assert_close_to_exact(approx_df, exact_df, *keys, **ranking.MAX_ERRORS)


def test_approx_metrics_are_within_tolerance_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.01")
    approx_df = queries.approx_ranking_metrics(spark, data_dir)
    exact_df = queries.classification_metrics(spark, data_dir)
    assert_close_to_exact(approx_df, exact_df, "model_name", "dataset")
