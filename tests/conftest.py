"""Fixtures shared by all tests."""

import pytest
from pyspark.sql import SparkSession

from ordersentry import Shop, Workspace
from ordersentry.operators import groups, quantiles, running
from ordersentry.orders.features import build_feature_table
from ordersentry.plans.training import train_and_save
from tests.shops import make_edge_case_tables, write_tables
from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def spark():
    # This time zone has midnight DST gaps in the data's date range, which must not affect results.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so a few hundred rows trigger the large-scale query plans."""
    monkeypatch.setattr(running, "PLAIN_WINDOW_ROWS", 1)
    monkeypatch.setattr(running, "SLICE_ROWS", 40)
    monkeypatch.setattr(groups, "LARGE_GROUP_ROWS", 20)
    monkeypatch.setattr(quantiles, "BINS_PER_DOUBLING", 1)
    monkeypatch.setattr(quantiles, "SPLIT_INTO", 16)


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    """Run a test with both the small-input and large-input query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def featured(spark):
    return build_feature_table(Shop.from_parquet(spark, get_sample_dir("sf0.01")))


@pytest.fixture(scope="session")
def baseline_workspace(spark):
    return Workspace(spark)


@pytest.fixture(scope="session")
def inputs(featured, baseline_workspace):
    return train_and_save(featured, baseline_workspace)


@pytest.fixture(scope="session")
def training_set(inputs):
    return inputs.training_set
