"""Tests for tables partitioned by month."""

from datetime import datetime

import pytest

from ordersentry import Workspace
from ordersentry.sources.storage import create_local_dataframe

SCHEMA = "id int, at timestamp_ntz"
TIMESTAMPS = [
    datetime(2017, 1, 31, 23, 59, 59),
    datetime(2017, 2, 1),
    datetime(2017, 3, 31, 23, 59, 59),
    datetime(2017, 4, 1),
    None,
]


def write_and_reopen_workspace(workspace: Workspace, timestamps: list) -> Workspace:
    workspace.write_by_month(
        "events",
        create_local_dataframe(workspace.spark, enumerate(timestamps), SCHEMA),
        "at",
    )
    return Workspace(workspace.spark, workspace.root)


def test_date_range_prunes_month_partitions(workspace, capsys):
    reopened = write_and_reopen_workspace(workspace, TIMESTAMPS)

    def read_ids(start: str | None, end: str | None) -> list[int]:
        return sorted(row.id for row in reopened.table("events", start, end).collect())

    assert read_ids(None, None) == [0, 1, 2, 3, 4]
    assert read_ids("2017-02-15", "2017-04-01") == [1, 2]
    assert read_ids("2017-03-01", "2017-04-01 00:00:01") == [2, 3]
    reopened.table("events", "2017-02-15").explain("formatted")
    assert "PartitionFilters: [isnotnull(month_start" in capsys.readouterr().out


@pytest.mark.parametrize("times", [[], [None]])
def test_table_without_timestamps_preserves_rows_and_columns(workspace, times):
    reopened = write_and_reopen_workspace(workspace, times)
    assert reopened.table("events").columns == ["id", "at"]
    assert reopened.table("events").count() == len(times)
    assert reopened.table("events", "2017-01-01", "2018-01-01").isEmpty()
