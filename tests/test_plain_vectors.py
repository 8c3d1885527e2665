"""Plain feature vectors contain the same values as Spark ML vectors."""

import numpy as np
import pytest

from ordersentry.kernels.arrays import vector_matrix
from ordersentry.modeling import preprocessing
from ordersentry.modeling.preprocessing import Preprocessing
from ordersentry.sources.storage import create_local_dataframe

SCHEMA = "amount double, state string, code double, blank string"
TRAIN_ROWS = [
    (1.0, "a", 0.0, None),
    (4.0, "it's", np.nan, None),
    (None, "a", 1e7, None),
]
UNSEEN_ROWS = [(9.0, "new", -0.0, "x"), (None, None, None, None), (2.5, "", 3.0, None)]


@pytest.mark.parametrize("listed_values", [1, 512])
def test_plain_and_ml_vectors_match_on_nulls_and_unseen_categories(
    spark, monkeypatch, listed_values
):
    monkeypatch.setattr(preprocessing, "_LISTED_VALUES", listed_values)
    train_df, df = (
        create_local_dataframe(spark, rows, SCHEMA)
        for rows in (TRAIN_ROWS, TRAIN_ROWS + UNSEEN_ROWS)
    )
    fitted = Preprocessing.fit(train_df, ["amount"], ["state", "code", "blank"])
    expected = [row.features.toArray() for row in fitted.transform(df).collect()]
    plain_vectors = (
        fitted.transform(df, plain=True).toArrow()["features"].combine_chunks()
    )
    np.testing.assert_array_equal(vector_matrix(plain_vectors), expected)
