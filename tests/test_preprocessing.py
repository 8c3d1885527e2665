"""Scalers and encoders are fitted on the training set only."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ordersentry.columns import MODEL_FEATURES
from ordersentry.functions.sql import with_columns
from ordersentry.modeling import encoding, preprocessing
from ordersentry.modeling.inputs import TEST, ModelInputs
from ordersentry.modeling.preprocessing import Preprocessing
from ordersentry.modeling.scaling import (
    apply_scaler,
    fit_scaler,
    load_scaler,
    save_scaler,
)
from ordersentry.sources.storage import create_local_dataframe

SCHEMA = "size double, flat double, blank double, kind string, flag int"
TRAIN_ROWS = [
    (1.0, 5.0, None, "b", 1),
    (2.0, 5.0, None, "a'$", 0),
    (3.0, 5.0, None, None, 1),
]


@pytest.mark.parametrize("rows", [11, 12])
def test_quartiles_are_computed_after_median_imputation(spark, rows):
    values = np.random.default_rng(rows).normal(size=rows)
    pdf = pd.DataFrame({f"n{k}": [*values[k:], *[np.nan] * k] for k in range(rows)})
    for params in fit_scaler(
        spark.createDataFrame(pa.Table.from_pandas(pdf)), list(pdf)
    ):
        column = pdf[params.feature]
        q1, q3 = column.fillna(column.median()).quantile([0.25, 0.75])
        assert params.median == pytest.approx(column.median())
        assert params.spread == pytest.approx(q3 - q1 or 1)


def test_saved_scaler_transforms_new_rows(spark, workspace):
    save_scaler(
        workspace,
        fit_scaler(
            create_local_dataframe(spark, TRAIN_ROWS, SCHEMA), ["size", "flat", "blank"]
        ),
    )
    df = create_local_dataframe(
        spark, [(50.0, 5 + 1e-14, 1.0, "x", 1), (None, 4.0, None, "y", 0)], SCHEMA
    )
    scaled = apply_scaler(df, load_scaler(workspace)).collect()
    assert list(map(tuple, scaled)) == [
        (48.0, 0.0, None, "x", 1),
        (0.0, -1.0, None, "y", 0),
    ]


def test_transform_handles_known_missing_and_unseen_values(spark):
    numeric = ["size", "flat", "blank"]
    categorical = ["kind", "flag"]
    fitted = Preprocessing.fit(
        create_local_dataframe(spark, TRAIN_ROWS, SCHEMA), numeric, categorical
    )
    fitted = Preprocessing.from_document(json.loads(json.dumps(fitted.to_document())))
    assert fitted.slot_names == [*numeric, "kind_a'$", "kind_b", "flag_0", "flag_1"]

    rows = [(3.0, 7.0, 9.0, "b", 0.0), (None,) * 5, (1.0, 5.0, None, "B", 2.0)]
    vectors = fitted.transform(
        create_local_dataframe(spark, rows, SCHEMA.replace("int", "double"))
    ).collect()
    assert [list(row.features.toArray()) for row in vectors] == [
        [1, 2, 0, 0, 1, 1, 0],
        [0, 0, 0, 1, 0, 0, 1],
        [-1, 0, 0, 0, 0, 0, 0],
    ]


def test_vocabulary_table_encodes_new_rows(spark, either_plan):
    vocabulary = encoding.fit_vocabulary(
        create_local_dataframe(spark, TRAIN_ROWS, SCHEMA), ["kind"]
    )
    assert [row.name for row in encoding.get_indicator_names(vocabulary).collect()] == [
        "kind_a'$",
        "kind_b",
    ]
    df = create_local_dataframe(spark, [("b",), (None,), ("new",)], "kind string")
    indices = encoding.with_category_indices(df, vocabulary, ["kind"]).collect()
    assert dict(map(tuple, indices)) == {"b": 1, None: 0, "new": None}


def test_fit_rejects_too_many_indicators(spark, monkeypatch):
    monkeypatch.setattr(preprocessing, "MAX_INDICATORS", 3)
    with pytest.raises(ValueError, match="over 3 values"):
        Preprocessing.fit(
            create_local_dataframe(spark, TRAIN_ROWS, SCHEMA), [], ["kind", "flag"]
        )


def test_high_cardinality_strings_are_dropped_except_states(spark):
    df = spark.range(100).selectExpr(
        "string(id) AS customer_state",
        "string(id) AS payment_type",
        "id % 3 AS few",
        "id AS many",
    )
    assert preprocessing.split_features_by_type(df) == (
        ["many"],
        ["customer_state", "few"],
    )


def test_held_out_rows_do_not_leak_into_fit(featured, inputs):
    is_test_row = f"{inputs.split.part} = {TEST}"
    overrides = {
        "total_price": f"IF({is_test_row}, 1e9, total_price)",
        "customer_state": f"IF({is_test_row}, 'elsewhere', customer_state)",
    }
    assert (
        ModelInputs.prepare(with_columns(featured, overrides)).preprocessing
        == inputs.preprocessing
    )
    assert inputs.preprocessing.inputs == list(MODEL_FEATURES)
