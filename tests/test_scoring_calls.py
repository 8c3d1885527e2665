"""The encoding and scoring UDFs run in a single JVM-to-Python round trip."""

import re

import numpy as np
import pytest

from ordersentry.columns import TARGET
from ordersentry.kernels.arrays import to_bytes
from ordersentry.kernels.models import LinearTerms, sigmoid
from ordersentry.modeling import classifiers
from ordersentry.modeling.preprocessing import Preprocessing
from ordersentry.modeling.scaling import ScalerParams

MODEL = classifiers.Model(to_bytes(LinearTerms(np.ones(1), np.array(0.0), np.zeros(1))))
EXPECTED_PROBABILITIES = list(sigmoid(np.array([-0.5, 0.0, 0.5])))


@pytest.fixture
def vectors(spark):
    df = spark.range(3, numPartitions=1).selectExpr("id", f"0 AS {TARGET}")
    return Preprocessing(["id"], [ScalerParams("id", 1.0, 2.0)], []).transform(
        df, plain=True
    )


def get_python_udf_calls(df, capsys) -> list[tuple[str, str]]:
    df.explain()
    return re.findall(r"ArrowEvalPython \[(\w+)\((\w+)", capsys.readouterr().out)


def test_probability_uses_single_chained_udf_call(vectors, capsys):
    scored_df = classifiers.with_probability(vectors, MODEL).select("risk_probability")
    assert get_python_udf_calls(scored_df, capsys) == [("score_batch", "encode_batch")]
    assert [score for (score,) in scored_df.collect()] == pytest.approx(
        EXPECTED_PROBABILITIES
    )


def test_multiple_models_share_single_chained_udf_call(vectors, capsys):
    scored_df = classifiers.build_score_table(vectors, {"a": MODEL, "b": MODEL}, "id")
    assert get_python_udf_calls(scored_df, capsys) == [("score_batch", "encode_batch")]
    assert [row.y_proba for row in sorted(scored_df.collect())] == pytest.approx(
        EXPECTED_PROBABILITIES * 2
    )
