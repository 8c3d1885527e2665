"""Tests that training rows can be oversampled without a VectorAssembler."""

import numpy as np

from ordersentry import Settings
from ordersentry.columns import TARGET
from ordersentry.kernels.arrays import vector_matrix
from ordersentry.modeling.inputs import ModelInputs
from ordersentry.modeling.preprocessing import has_ml_vectors


def test_oversampling_matches_for_plain_and_ml_vectors(spark):
    df = spark.range(200, numPartitions=1).selectExpr(
        "string(id) AS order_id",
        f"int(id % 20 = 0) AS {TARGET}",
        "sqrt(id) AS amount",
        "string(id % 3) AS state",
    )
    settings = Settings(train_start=None, train_end=None, resampling="smote")
    inputs = ModelInputs.prepare(df, settings)
    assert not has_ml_vectors(inputs.light.train)
    plain_vectors = (
        inputs.light.train.toArrow().sort_by("order_id")["features"].combine_chunks()
    )
    expected = [row.features.toArray() for row in sorted(inputs.train.collect())]
    assert len(expected) == 152 + 152 * 15 // 100
    np.testing.assert_array_equal(vector_matrix(plain_vectors), expected)
