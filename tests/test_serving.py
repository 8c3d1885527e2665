"""Tests for request validation, scoring and logging. The malformed request bodies are synthetic."""

import json
from dataclasses import replace
from datetime import datetime

import pytest
from ordersentry.columns import MODEL_FEATURES
from ordersentry.orders.features import build_scoreable_orders
from ordersentry.serving import requests, scoring
from ordersentry.sources.schemas import REQUEST_SCHEMA
from ordersentry.sources.storage import create_local_dataframe
from tests.support import collect_by_key


def deliveries(spark, bodies: dict[int, str | None]):
    rows = [
        (request_id, datetime(2018, 7, 1 + request_id % 28), body)
        for request_id, body in bodies.items()
    ]
    return create_local_dataframe(spark, rows, REQUEST_SCHEMA)


def create_request_body(**overrides) -> str:
    return json.dumps({"input_data": dict.fromkeys(MODEL_FEATURES) | overrides})


def test_validation_reports_status_and_missing_or_extra_columns(spark):
    malformed = ("malformed", None, None)
    cases = {
        ' {"x": 1,\n "input_data" : {"b": null, "a": "?"}} ': ("accepted", "", ""),
        '{"input_data": {"a": 1, "b": 2, "z": 1, "z": 2, "É": {"c": 1}}}': (
            "accepted",
            "",
            "z,É",
        ),
        '{"input_data": {"A": 1, "nested": {"b": 2}}}': (
            "missing_features",
            "a,b",
            "A,nested",
        ),
        '{"input_data": {}}': ("missing_features", "a,b", ""),
        '{"input_data": {"a": 1, "b": 2}': malformed,
        '{"input_data": {"a": 1, "b": 2}} and more': malformed,
        '{"input_data": {"a": 1, "b": 2}}]}': malformed,
        '{"input_data": {"a": 1, "b": 2}}, {}': malformed,
        '{"input_data": {"a": 1, "b": 2}}], "x": [1': malformed,
        '{"input_data": {"a": 1, "b": 2}}], "closed": true} junk': malformed,
        '{"input_data": {"a": 1, "b": 2}}], "seal": "forged"} junk': malformed,
        '{}], "body": [{"input_data": {"a": 1, "b": 2}}': malformed,
        '{"input_data": {"a": 1, "b": 2}}, "x": 1': malformed,
        '[{"input_data": {"a": 1, "b": 2}}]': malformed,
        "{'input_data': {'a': 1, 'b': 2}}": malformed,
        '{"input_data": [{"a": 1, "b": 2}]}': malformed,
        '{"input_data": "{}"}': malformed,
        '{"input_data": null}': malformed,
        '{"a": 1, "b": 2}': malformed,
        "": malformed,
        None: malformed,
    }
    requests_df = deliveries(spark, dict(enumerate(cases)))
    validated = collect_by_key(
        requests.validate_requests(requests_df.union(requests_df), ["b", "a"]),
        "request_id",
    )
    actual = {
        row.request_body: (row.status, row.missing_columns, row.extra_columns)
        for row in validated.values()
    }
    assert actual == cases
    assert {row.deliveries for row in validated.values()} == {2}


def test_type_mismatch_yields_null_without_affecting_other_fields(spark):
    invalid_numbers = [
        '"5"',
        "true",
        '{"after": 1}',
        "[1, [2]]",
        "1e999",
        '"NaN"',
        '""',
        "null",
    ]
    invalid_strings = ["5", "true", '{"after": 1}', '["a"]', "null", "1.5", "[]", "{}"]
    bodies = [
        f'{{"input_data": {{"number": {number}, "text": {text}, "after": 7}}}}'
        for number, text in [*zip(invalid_numbers, invalid_strings), ("-2e1", '"5"')]
    ]
    requests_df = deliveries(spark, dict(enumerate(bodies)))
    rows = requests.with_request_features(
        requests_df, ["number", "text", "after"], ["text"]
    ).collect()
    assert [row[-3:] for row in rows] == [(None, None, 7.0)] * 8 + [(-20.0, "5", 7.0)]


def test_splits_complete_and_incomplete_rows(spark):
    df = create_local_dataframe(
        spark, [(1, 1, "x"), (2, None, None)], "id int, a int, b string"
    )
    complete_df, incomplete_df = requests.split_by_completeness(df, ["a", "b"])
    assert [row.id for row in complete_df.collect()] == [1]
    assert [(row.id, row.null_features) for row in incomplete_df.collect()] == [
        (2, "a,b")
    ]


def assert_consistent_decisions(scored_pdf) -> None:
    probability = scored_pdf.risk_probability
    assert probability.between(0, 1).all()
    assert (
        scored_pdf.prediction == (probability >= scored_pdf.decision_threshold)
    ).all()
    tier = (probability >= 0.4).astype(int) + (probability >= 0.7)
    assert (
        scored_pdf.risk_level == tier.map(dict(enumerate(["Low", "Medium", "High"])))
    ).all()
    actions = dict(enumerate(["Standard Process", "Monitor", "Manual Review"]))
    assert (scored_pdf.recommended_action == tier.map(actions)).all()
