"""Building a model for serving avoids redundant scans and sorts of wide rows."""

import pytest

from ordersentry import Shop
from ordersentry.columns import MODEL_FEATURES, ORDER_ID, PURCHASE_TIME, TARGET
from ordersentry.modeling.classifiers import TrainingSet
from ordersentry.modeling.preprocessing import Preprocessing
from ordersentry.modeling.scaling import ScalerParams
from ordersentry.operators import running
from ordersentry.orders import history
from ordersentry.orders.features import build_order_columns
from ordersentry.serving import queries
from ordersentry.session import default_settings
from ordersentry.settings import Settings
from ordersentry.sources.storage import materialize
from tests.support import assert_same_rows, session_settings

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
OBJECT_HASH_AGGREGATE_KEY = "spark.sql.execution.useObjectHashAggregateExec"


def test_training_sample_scans_input_once(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    columns = ("id", f"string(id) AS {ORDER_ID}", f"int(id % 2) AS {TARGET}")
    df = spark.range(4000, numPartitions=2).selectExpr(*columns)
    preprocessing = Preprocessing(["id"], [ScalerParams("id", 1.0, 2.0)], [])
    vectors_df = preprocessing.transform(
        df.mapInArrow(count_rows, df.schema), plain=True
    )
    TrainingSet.of(vectors_df, {0: 2000, 1: 2000}, Settings(max_fit_rows=100))
    assert rows_scanned.value == 4000


def test_serving_builds_only_model_features(spark, awkward_dir):
    features_df = queries._load_scoreable_orders(spark, awkward_dir)
    assert features_df.columns == [ORDER_ID, PURCHASE_TIME, TARGET, *MODEL_FEATURES]


def test_large_input_uses_sort_aggregate_and_jit_method_limit(
    spark, awkward_dir, monkeypatch, capsys
):
    columns = [
        ORDER_ID,
        "total_price",
        "payment_type",
        history.SELLER.rate,
        history.CATEGORY.rate,
    ]
    shop = Shop.from_parquet(spark, awkward_dir)
    method_limits = []
    expected_df = build_order_columns(shop, columns)

    def materialize_spy(df, buckets=None):
        df.explain()
        method_limits.append(spark.conf.get(HUGE_METHOD_LIMIT_KEY))
        return materialize(df, buckets)

    monkeypatch.setattr(history, "materialize", materialize_spy)
    monkeypatch.setattr(running, "PLAIN_WINDOW_ROWS", 1)
    assert_same_rows(build_order_columns(shop, columns), expected_df)
    plan = capsys.readouterr().out
    assert "collect_list" in plan and "ObjectHashAggregate" not in plan
    assert method_limits == ["8000"]


def test_default_settings_respect_session_conf_and_are_unset_on_exit(spark):
    def get_conf_values():
        return [
            spark.conf.get(key, None)
            for key in (HUGE_METHOD_LIMIT_KEY, OBJECT_HASH_AGGREGATE_KEY)
        ]

    with session_settings(spark, {HUGE_METHOD_LIMIT_KEY: "9000"}):
        defaults = {HUGE_METHOD_LIMIT_KEY: "8000", OBJECT_HASH_AGGREGATE_KEY: "false"}
        with pytest.raises(RuntimeError), default_settings(spark, defaults):
            with default_settings(spark, defaults):
                assert get_conf_values() == ["9000", "false"]
            assert get_conf_values() == ["9000", "false"]
            raise RuntimeError
        assert get_conf_values() == ["9000", None]
