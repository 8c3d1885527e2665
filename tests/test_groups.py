"""Tests for per-key aggregations and joins, with and without data skew."""

import pytest
from ordersentry.operators import groups
from ordersentry.sources.storage import create_local_dataframe
from tests.support import assert_same_rows, session_settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("tie", value, "x", 1) for value in "babac"]
    rows += [("blank", None, None, None)] * 2
    rows += [("mostly_null", value, None, 2) for value in (None, None, "z")]
    rows += [("code_points", value, "", 0) for value in ("\U0001f9f8", "\uff5a")]
    rows += [("huge", f"v{min(n, 90)}", f"w{n % 2}", 1) for n in range(100)]
    return create_local_dataframe(
        spark, rows, "key string, a string, b string, amount int"
    )


def test_distinct_counts_and_modes(lines, either_plan):
    summary_df = groups.aggregate_by_key(
        lines,
        "key",
        {"total": "sum(amount)"},
        {"as": "a", "bs": "b"},
        {"top_a": "a", "top_b": "b"},
    )
    assert dict(summary_df.dtypes)["as"] == "bigint"
    assert sorted(map(tuple, summary_df.collect())) == [
        ("blank", None, 0, 0, None, None),
        ("code_points", 0, 2, 1, "\uff5a", ""),
        ("huge", 100, 91, 2, "v90", "w0"),
        ("mostly_null", 6, 1, 0, "z", None),
        ("tie", 5, 3, 1, "a", "x"),
    ]


def test_join_children_matches_left_join(spark, lines, either_plan):
    parents_df = create_local_dataframe(
        spark, [("huge", 1), ("tie", 2), ("childless", 3)], "key string, p int"
    )
    joined_df = groups.join_children(parents_df, lines, "key")
    expected_df = parents_df.join(lines, "key", "left")
    assert sorted(joined_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_has_large_group_flags_only_skewed_keys(spark):
    df = spark.range(200_000)
    assert groups.has_large_group(df.selectExpr("IF(id % 3 = 0, 0, id) AS key"), "key")
    assert not groups.has_large_group(df.selectExpr("id % 100 AS key"), "key")


def test_skew_join_applies_despite_downstream_aggregation(spark, capsys):
    parents_df = spark.range(100).groupBy("id").count()
    ids_df = spark.range(90_000, numPartitions=6)
    children_df = ids_df.selectExpr("IF(id % 3 = 0, id, 0) AS id", "id AS n")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        sums_df = (
            groups.join_children(parents_df, children_df, "id").groupBy("id").sum("n")
        )
        assert len(sums_df.collect()) == 100
    sums_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_distributes_hot_key_without_aqe(spark, hot_key):
    ids_df = spark.range(400_000, numPartitions=16)
    skewed_df = ids_df.selectExpr(f"IF(id % 2 = 0, {hot_key}, id % 2000) AS key")
    lookup_df = spark.range(1000).selectExpr("id AS key", "string(id) AS name")
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = groups.lookup_join(skewed_df, lookup_df, "key")
        by_partition = joined_df.selectExpr(
            "spark_partition_id() AS task", "name"
        ).groupBy("task")
        partition_stats = by_partition.agg({"*": "count", "name": "max"}).collect()
        assert max(row["count(1)"] for row in partition_stats) < 400_000 / 3
        expected_df = skewed_df.join(lookup_df, "key", "left")
        assert_same_rows(
            *(
                df.groupBy(expected_df.columns).count()
                for df in (joined_df, expected_df)
            )
        )
    assert joined_df.columns == expected_df.columns
