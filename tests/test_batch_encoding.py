"""Tests that batch-encoded vectors are interchangeable with Spark ML's VectorAssembler output."""

import numpy as np

from ordersentry import Workspace
from ordersentry.modeling.preprocessing import Preprocessing, has_ml_vectors
from ordersentry.sources.storage import create_local_dataframe


def test_stored_vectors_match_vector_assembler(spark, workspace):
    train_rows = [
        (1.0, None, "a", 0.0),
        (4.0, None, "b", np.nan),
        (None, None, "a", 2.0),
    ]
    unseen_rows = [
        (9.0, 1, "new", -0.0),
        (None, None, None, None),
        (2.5, 2, "", -np.nan),
    ]
    schema = "amount double, blank int, state string, code double"
    train_df, full_df = (
        create_local_dataframe(spark, rows, schema).coalesce(1)
        for rows in (train_rows, train_rows + unseen_rows)
    )
    preprocessor = Preprocessing.fit(train_df, ["amount", "blank"], ["state", "code"])
    workspace.write_table(
        "vectors",
        preprocessor.with_ml_vectors(preprocessor.transform(full_df, plain=True)),
    )
    stored_df = Workspace(spark, workspace.root).table("vectors")
    assert has_ml_vectors(stored_df)
    actual, expected = (
        [row.features.toArray() for row in df.collect()]
        for df in (stored_df, preprocessor.transform(full_df))
    )
    np.testing.assert_array_equal(actual, expected)
