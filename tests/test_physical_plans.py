"""Tests that physical plans prune columns, push down filters and avoid expensive operators."""

import re

import pytest

from ordersentry.catalog import QUERIES
from tests.support import get_sample_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain(name: str, data_dir: str | None = None) -> str:
        QUERIES[name](spark, data_dir or get_sample_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("order_payment_flags", "order_id order_status payment_type"),
        ("seller_history", "order_id order_status order_purchase_timestamp seller_id"),
        ("prediction_kpis", "log_id created_at risk_probability"),
        ("threshold_sweep", "model_name dataset y_true y_proba"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, columns):
    assert get_scanned_columns(plan_of(name)) == set(columns.split())


def test_filters_are_pushed_down(plan_of):
    assert "PushedFilters: [In(order_status" in plan_of("order_time_features")
    assert "EqualTo(dataset,test)" in plan_of("classification_report")


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_risky_segments"))


@pytest.mark.parametrize("name", ["threshold_sweep", "tier_workload"])
def test_source_is_scanned_once(plan_of, name):
    assert plan_of(name).count("ReadSchema") == 1


@pytest.mark.parametrize("name", ["risk_drivers", "classification_metrics"])
def test_no_cross_joins_or_python_udfs(plan_of, awkward_dir, either_plan, name):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InArrow", plan_of(name, awkward_dir)
    )
