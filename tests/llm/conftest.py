"""Fixtures for the corpus tests."""

import pytest

from ordersentry.llm import (
    frames,
    html_extraction,
    jaccard_join,
    substring_dedup,
    url_filter,
)
from tests.support import session_settings


@pytest.fixture
def spread_out(spark, monkeypatch, as_if_large):
    """Force large-scale code paths on small inputs: salting, many tasks and many batches."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(substring_dedup, "COMMON_LEVEL", 1)
    monkeypatch.setattr(jaccard_join, "CHUNK_DOCUMENTS", 6)
    monkeypatch.setattr(html_extraction, "PART_BYTES", 3000)
    monkeypatch.setattr(html_extraction, "PART_PAGES", 1)
    monkeypatch.setattr(url_filter, "RULES_PER_PASS", 200)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["compact", "spread out"])
def any_layout(request):
    if request.param == "spread out":
        request.getfixturevalue("spread_out")
