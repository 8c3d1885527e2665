"""Tests for the command-line interface."""

import pytest

from ordersentry import cli
from ordersentry.catalog import QUERIES
from tests.support import get_sample_dir


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_lists_all_queries_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_passes_settings_to_pipeline_stages(workspace):
    path_args = ["--data", get_sample_dir("sf0.001"), "--output", workspace.root]
    assert (
        cli.main(["run", *path_args, "--last", "label", "--label-policy", "risk_score"])
        == 0
    )
    labelled_df = workspace.table("labelled")
    assert not labelled_df.filter(
        "order_status = 'delivered' AND problematic_order = 1"
    ).isEmpty()


def test_missing_input_reports_error_without_traceback(capsys, tmp_path):
    assert cli.main(["score", "featured", "--output", str(tmp_path)]) == 1
    assert "run the 'benchmark' stage first" in capsys.readouterr().err
    assert (
        cli.main(["stream", "reviews", "--feed", "nowhere", "--output", str(tmp_path)])
        == 1
    )
    assert "nowhere is absent" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments",
    [
        "run --data d --output o --first prepare --last load",
        "run --data d --output o --test-share 2",
        "run --data d --output o --train-start soon",
        "stream orders --feed f --output o",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())
