"""Pipeline stages minimize storage and shuffle costs."""

from pathlib import Path

import pyarrow.parquet as pq
from ordersentry.sources.storage import materialize


def get_compression_codecs(df) -> set[str]:
    files = (Path(uri.removeprefix("file://")) for uri in df.inputFiles())
    return {pq.read_metadata(file).row_group(0).column(0).compression for file in files}


def test_stage_and_scratch_tables_use_zstd_compression(spark, workspace):
    df = spark.range(10, numPartitions=1)
    assert (
        get_compression_codecs(workspace.write_table("numbers", df))
        == get_compression_codecs(materialize(df))
        == {"ZSTD"}
    )


def test_appended_tables_use_zstd_compression(spark, workspace):
    workspace.append_table("log", spark.range(10, numPartitions=1))
    assert get_compression_codecs(workspace.appended_table("log")) == {"ZSTD"}
