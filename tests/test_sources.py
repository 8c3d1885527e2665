"""Tests for reading source tables and writing outputs."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from ordersentry import Shop, Workspace
from ordersentry.session import map_concurrently
from ordersentry.sources import storage
from ordersentry.sources.csv_files import read_csv
from ordersentry.sources.schemas import REVIEWS
from ordersentry.sources.workspace import MissingOutputError


@pytest.mark.parametrize("record_end", ["\n", "\r\n"])
def test_read_csv_preserves_text_values(spark, tmp_path, record_end):
    # Synthetic edge cases, each of which breaks a naive CSV parser.
    values = ["a,b", 'say "hi"', "c:\\", '\\"', "x\ny", "x\r\ny", "\r", " pad "]
    values += ["#1", "\U0001f9f8é"]
    values += ["007", "1e5", "null", 'long "line"\r\n' * 3000]
    fields = ['"' + value.replace('"', '""') + '"' for value in values] + ['""', ""]
    lines = ["text,n", *(f"{field},{n}" for n, field in enumerate(fields)), ""]
    (tmp_path / "t.csv").write_bytes(record_end.join(lines).encode())
    rows = read_csv(spark, str(tmp_path / "t.csv")).collect()
    assert [row.text for row in rows] == [*values, None, None]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "order_reviews.csv").write_text(
        "review_creation_date,channel,review_score,order_id\n"
        "2018-01-02 03:04:05,web,4.0,0012\n"
        "yesterday,app,many,1e3\n"
    )
    shop = Shop.from_csv(spark, str(tmp_path))
    reviews_df = shop.table(REVIEWS).select(
        "order_id", "review_score", "review_creation_date"
    )
    assert list(map(tuple, reviews_df.collect())) == [
        ("0012", 4, datetime(2018, 1, 2, 3, 4, 5)),
        ("1e3", None, None),
    ]
    assert dict(shop.table(REVIEWS).dtypes) == REVIEWS.types
    assert "channel" in shop.raw(REVIEWS).columns


def test_missing_output_error_names_upstream_stage(spark, workspace):
    with pytest.raises(
        MissingOutputError, match="train, preprocessing; run the 'prepare' stage"
    ):
        workspace.require(tables=["train"], documents=["preprocessing"])
    Path(workspace.table_path("featured")).mkdir(parents=True)
    with pytest.raises(MissingOutputError, match="'features'"):
        workspace.table("featured")


def test_writes_overwrite_existing_outputs(spark, workspace):
    for num_rows in (5, 0):
        workspace.write_table("t", spark.range(num_rows))
        workspace.write_report("r", spark.range(num_rows))
        workspace.write_document("d", {"rows": num_rows, "text": "é"})
    reopened = Workspace(spark, workspace.root)
    assert reopened.table("t").isEmpty()
    assert (reopened.report("r").columns, reopened.report("r").count()) == (["id"], 0)
    assert reopened.document("d") == {"rows": 0, "text": "é"}


def create_session_stub(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_is_read_from_session_conf():
    cluster_session = create_session_stub(
        "yarn", {storage.CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert storage.get_checkpoint_dir(cluster_session) == "hdfs:///shared"
    assert cluster_session.sparkContext.getCheckpointDir() == "hdfs:///shared"


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode(spark):
    local_session = create_session_stub("local[2]", {})
    local_session._jvm, local_session._jsc = spark._jvm, spark._jsc
    assert Path(storage.get_checkpoint_dir(local_session)).is_dir()
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_checkpoint_dir(create_session_stub("yarn", {}))


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = storage.materialize(spark.range(2))
    with storage.scratch_scope():
        scoped_dfs = map_concurrently(
            spark, storage.materialize, [outer_df, spark.range(3)]
        )
        files = [df.inputFiles()[0] for df in scoped_dfs]
        assert [df.count() for df in scoped_dfs] == [2, 3]
    assert all(
        storage.get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in files
    )
    assert not any(storage.exists(spark, file) for file in files)
    assert outer_df.count() == 2


def test_materialized_result_is_readable_after_scratch_cleanup(spark):
    result_df = storage.materialize_result(
        spark, lambda: storage.materialize(spark.range(3))
    )
    assert result_df.count() == 3
