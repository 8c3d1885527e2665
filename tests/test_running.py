"""Running totals match a reference Python loop over the sorted rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordersentry.operators import running
from ordersentry.sources.storage import create_local_dataframe
from tests.support import collect_by_key, session_settings


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 2 + list("abcd")
    return [
        (
            n,
            rng.choice([*keys, f"lone{n}"]),
            rng.choice([5, 5, 5, None, n]),
            rng.choice([0, 3, None]),
        )
        for n in range(900)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return create_local_dataframe(
        spark, rows, "id int, key string, time int, amount int"
    )


def test_computes_preceding_row_sums_and_group_totals(rows, table, either_plan):
    totals_df = running.with_running_totals(
        table,
        ["key"],
        ["time", "id"],
        {"earlier": "1", "spent": "amount"},
        {"whole": "amount"},
    )
    actual = collect_by_key(totals_df, "id")
    assert totals_df.columns == [*table.columns, "earlier", "spent", "whole"]
    assert len(actual) == len(rows)

    counts, sums = Counter(), Counter()
    for n, key, _, amount in sorted(
        rows, key=lambda r: (r[2] is not None, r[2] or 0, r[0])
    ):
        assert (actual[n].earlier, actual[n].spent) == (counts[key], sums[key])
        counts[key] += 1
        sums[key] += amount or 0
    assert all(row.whole == sums[row.key] for row in actual.values())


def test_rows_are_numbered_without_gaps(rows, table, either_plan):
    numbered = collect_by_key(running.with_row_number(table, "place", ["-id"]), "id")
    assert [numbered[n].place for n in range(len(rows))] == list(
        range(len(rows), 0, -1)
    )


def test_hot_key_with_tied_timestamps_is_spread_across_partitions(spark, as_if_large):
    skewed_df = spark.range(4000).selectExpr("id", "'hot' AS key", "5 AS time")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = running.with_running_totals(
            skewed_df, ["key"], ["time", "id"], {"earlier": "1"}
        )
        actual = totals_df.withColumn("task", F.spark_partition_id()).collect()
    assert all(row.earlier == row.id for row in actual)
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 4


def test_running_totals_handle_empty_input(table, either_plan):
    assert running.with_running_totals(
        table.filter("id < 0"), ["key"], ["id"], {"n": "1"}
    ).isEmpty()


def test_running_totals_are_correct_at_max_slices(spark, monkeypatch):
    monkeypatch.setattr(running, "SLICE_ROWS", 4)
    df = spark.range(8 * running.MAX_SLICES).selectExpr("id", "id % 3 AS key")
    totals_df = running.with_running_totals(df, ["key"], ["id"], {"earlier": "1"})
    assert totals_df.filter("earlier = id DIV 3").count() == 8 * running.MAX_SLICES
