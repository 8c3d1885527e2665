"""Tests for the corpus query CLI."""

from ordersentry.llm import __main__ as command_line
from tests.llm.corpora import sample_rows
from tests.support import get_sample_dir


def test_writes_query_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output_path = str(tmp_path / "verdicts")
    command_line.main(
        ["url_verdicts", "--data", get_sample_dir("sf0.001"), "--output", output_path]
    )
    assert spark.read.parquet(output_path).count() == len(
        sample_rows("pages", "sf0.001")
    )
