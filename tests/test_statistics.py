"""Quantiles, cardinalities and correlations match NumPy and pandas."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ordersentry.operators import cardinality
from ordersentry.operators.quantiles import OrderStatistics

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(3)
    null_mask = rng.random(NUM_ROWS) < 0.4
    return pd.DataFrame(
        {
            "signed": rng.normal(size=NUM_ROWS),
            "heavy": rng.lognormal(0, 12, NUM_ROWS) * rng.choice([-1, 0, 1], NUM_ROWS),
            "crowded": 1e6 + rng.integers(0, 2000, NUM_ROWS) * 2.0**-20,
            "tied": np.where(
                rng.random(NUM_ROWS) < 0.6, 7.0, rng.integers(0, 20, NUM_ROWS)
            ),
            "gappy": np.where(null_mask, np.nan, rng.random(NUM_ROWS)),
            "constant_beside_gappy": np.where(null_mask, rng.random(NUM_ROWS), 0.1),
            "single": [4.5] + [np.nan] * (NUM_ROWS - 1),
            "nothing": np.nan,
        }
    )


@pytest.fixture(scope="module")
def table(spark, frame):
    return spark.createDataFrame(pa.Table.from_pandas(frame))


def test_quantiles_are_exact(frame, table, either_plan):
    probabilities = [0, 0.05, 0.25, 0.5, 0.75, 0.95, 1]
    statistics = OrderStatistics(table, {name: name for name in frame})
    actual = statistics.quantiles(dict.fromkeys(frame, probabilities))
    assert statistics.counts == frame.count().to_dict()
    assert actual.pop("nothing") == [None] * len(probabilities)
    for name, quantiles in actual.items():
        np.testing.assert_allclose(
            quantiles, frame[name].quantile(probabilities), rtol=1e-13
        )


def test_approx_ranks_are_within_error_bound(frame, table, as_if_large):
    ranks = range(0, NUM_ROWS, 250)
    estimates = OrderStatistics(table, {"x": "signed"}).at(
        {"x": ranks}, rank_error=0.01
    )["x"]
    for rank in ranks:
        assert abs((frame.signed < estimates[rank]).sum() - rank) <= 0.01 * NUM_ROWS


def test_classifies_columns_at_cardinality_thresholds(spark):
    df = spark.range(5000, numPartitions=4).selectExpr(
        "IF(id % 10 = 9, NULL, id % 10) AS nine",
        "id % 10 / 3D AS ten",
        "string(id % 20) AS twenty",
        "IF(id % 21 = 0, '', string(id % 21)) AS twenty_and_empty",
        "CAST(NULL AS STRING) AS nothing",
        "id",
        "current_date() AS ignored",
    )
    assert cardinality.classify_columns(df) == {
        "nine": "num_but_cat",
        "ten": "num",
        "twenty": "cat",
        "twenty_and_empty": "cat_but_car",
        "nothing": "cat",
        "id": "num",
    }


def test_high_cardinality_estimate_is_within_tolerance(spark):
    df = spark.range(400_000, numPartitions=4).selectExpr("string(id % 300000) AS text")
    (row,) = cardinality.cardinality_profile(df, sketch_bits=14).collect()
    assert row.value_count == 400_000
    assert row.distinct_estimate == pytest.approx(300_000, rel=0.03)
