"""Hand-computed cases for ties, thresholds and nulls in top-N rankings, rules and model reports."""

from datetime import datetime

import pytest

from ordersentry.columns import TARGET
from ordersentry.evaluation.comparison import classification_report, compare_models
from ordersentry.reports import dashboard
from ordersentry.serving import monitoring, reasons
from ordersentry.sources.storage import create_local_dataframe
from tests.support import collect_by_key


def test_ranks_top_risky_segments(spark):
    # (category, state, seller, order count, problem order count)
    groups = [
        ("toy_cars", "BB", "s2", 50, 10),
        ("art", "AA", "s1", 100, 20),
        ("too_few", "CC", None, 49, 49),
        ("unknown", None, "s3", 20, 15),
        ("unknown", None, "s4", 19, 19),
        ("unknown", None, None, 21, 0),
    ]
    rows = [
        (*keys, int(n < num_problems))
        for *keys, num_orders, num_problems in groups
        for n in range(num_orders)
    ]
    schema = ", ".join(f"{name} string" for name in dashboard.SEGMENT_FACTS)
    orders_df = create_local_dataframe(spark, rows, f"{schema}, {TARGET} int")
    assert sorted(
        map(tuple, dashboard.top_risky_segments(orders_df, top=2).collect())
    ) == [
        ("category", 1, "art", "Art", 100, 20.0),
        ("category", 2, "toy_cars", "Toy Cars", 50, 20.0),
        ("seller", 1, "s3", "s3", 20, 75.0),
        ("seller", 2, "s1", "s1", 100, 20.0),
        ("state", 1, "AA", "AA", 100, 20.0),
        ("state", 2, "BB", "BB", 50, 20.0),
    ]
    assert sorted(
        map(tuple, dashboard.build_risk_briefing(orders_df, top=1).collect())
    ) == [
        ("category", 1, "unknown", 60, 34 / 60),
        ("overall", 1, "all", 259, 113 / 259),
        ("seller", 1, "s3", 20, 0.75),
        ("state", 1, "CC", 49, 1.0),
    ]


def test_evaluates_rules_at_threshold_boundaries(spark):
    rows = [("on", 0.35, 10, 0.1, 0.1, 2, 4), ("below", 0.349, 9, 0.099, 0.099, 1, 3)]
    rows += [
        ("unknown", None, None, None, None, None, None),
        ("one", None, 10, 0, 0, None, 0),
    ]
    schema = ", ".join(
        ["order_id string", *(f"{name} double" for name in reasons.INPUT_COLUMNS)]
    )
    actual = collect_by_key(
        reasons.evaluate_rules(create_local_dataframe(spark, rows, schema)), "order_id"
    )
    assert {key: row[1:] for key, row in actual.items()} == {
        "on": (",".join(reasons.RULES), 6),
        "below": ("", 0),
        "unknown": ("", 0),
        "one": ("long_delivery", 1),
    }


def test_realised_performance_handles_unmatched_orders_and_null_versions(spark):
    june = datetime(2018, 6, 30, 23, 59, 59)
    july = datetime(2018, 7, 1)
    predictions = [
        ("bad", "v1", june, 1),
        ("bad", "v1", june, 0),
        ("good", "v1", june, 1),
    ]
    predictions += [
        (None, "v1", june, 1),
        ("lost", "v1", july, 1),
        ("good", None, july, 0),
    ]
    schema = "order_id string, model_version string, created_at timestamp_ntz, prediction int"
    outcomes_df = create_local_dataframe(
        spark, [("bad", 1), ("good", 0)], f"order_id string, {TARGET} int"
    )
    metrics_df = monitoring.compute_realised_performance(
        create_local_dataframe(spark, predictions, schema), outcomes_df
    )
    assert {row[:2]: row[2:10] for row in metrics_df.collect()} == {
        ("v1", "2018-06"): (4, 3, 1, 1, 1, 0, 0.5, 0.5),
        ("v1", "2018-07"): (1, 0, 0, 0, 0, 0, 0.0, 0.0),
        (None, "2018-07"): (1, 1, 0, 0, 0, 1, 0.0, 0.0),
    }


def test_classification_report_and_train_test_gaps_for_overfit_model(spark):
    train = [("m", "train", 1, 0.9), ("m", "train", 0, 0.0)]
    test = [
        ("m", "test", y, p)
        for y, p in [(1, 0.5), (1, 0.05), (0, 0.5), (0, 0.2), (0, 0.0)]
    ]
    schema = "model_name string, dataset string, y_true int, y_proba double"
    report = collect_by_key(
        classification_report(create_local_dataframe(spark, test, schema)), "label"
    )
    assert report["1"][2:] == (2, 2, 1, 0.5, 0.5, 0.5)
    assert report["0"][2:] == pytest.approx((3, 3, 2, 2 / 3, 2 / 3, 2 / 3))
    assert (report["macro avg"].f1, report["weighted avg"].f1) == pytest.approx(
        (7 / 12, 0.6)
    )

    # All thresholds from 0.21 to 0.50 tie at F2 = 0.5, so the lowest is selected.
    (row,) = compare_models(
        create_local_dataframe(spark, train + test, schema)
    ).collect()
    assert (row.threshold_percent, row.f2, row.f2_gap, row.is_overfit) == (
        21,
        0.5,
        0.5,
        True,
    )
    assert row.roc_auc_gap == pytest.approx(1 - 3.5 / 6)
