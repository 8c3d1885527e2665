"""Tests for quality scoring, using synthetic low-quality text and a placeholder toxic term."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersentry.llm import queries
from ordersentry.llm.quality import fit_quality_model, score_quality
from ordersentry.sources.storage import read_table
from tests.llm.corpora import generate_text, sample_rows, table
from tests.support import collect_by_key, get_sample_dir

DOCS_SCHEMA = "doc_id long, url string, text string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


class StubClassifier:
    """Classifier stub that casts the text to a double and uses it as the quality log-odds."""

    def log_odds(self, text):
        return F.struct(
            text.cast("double").alias("quality"), F.lit(-5.0).alias("toxic")
        )


def test_site_prior_dominates_ambiguous_texts_only_on_large_sites(spark, any_layout):
    sites = {
        "good/a/": (3, 60),
        "bad/a/": (-3, 60),
        "mixed/a/": (3, 30),
        "mixed/b/": (-3, 30),
    }
    sites |= {"small/a/": (-3, 1), "unknown/a/": (0, 0)}
    rows = [
        (None, f"x://{site}", str(log_odds))
        for site, (log_odds, n) in sites.items()
        for _ in range(n)
    ]
    rows += [(doc_id, f"x://{site}", "0") for doc_id, site in enumerate(sites)]
    scored_rows = score_quality(
        table(spark, rows, DOCS_SCHEMA), StubClassifier()
    ).collect()
    scores = {
        row.host + row.path: row.quality_score
        for row in scored_rows
        if row.doc_id is not None
    }
    assert len(scored_rows) == len(rows)
    assert min(scores["good/a/"], scores["mixed/a/"]) > 0.9
    assert max(scores["bad/a/"], scores["mixed/b/"]) < 0.1 < scores["small/a/"] < 0.5
    assert scores["unknown/a/"] == pytest.approx(0.5)


def test_handles_edge_cases_and_unseen_forms_of_toxic_stem(spark):
    def make_text(seed, is_good, is_toxic):
        text = generate_text(seed, 60) + (
            f" grobnak{generate_text(-seed, 1)}" if is_toxic else ""
        )
        return text if is_good else text.upper().replace(" ", "!! ")

    labels = [(i, int(i % 4 > 0), int(i % 5 == 0)) for i in range(1, 200)]
    rows = [
        (i, None, make_text(i, is_good, is_toxic)) for i, is_good, is_toxic in labels
    ]
    labels += [(1, 1, 0), (2, None, None), (None, 0, 1), (999, 0, 0)]
    model = fit_quality_model(
        table(spark, rows + rows[:3], DOCS_SCHEMA), table(spark, labels, LABELS_SCHEMA)
    )
    unseen_texts = [
        make_text(500, 1, 0),
        generate_text(501, 100_000),
        make_text(502, 0, 0),
        make_text(503, 1, 1),
        None,
        " ",
    ]
    docs = table(
        spark, [(i, None, text) for i, text in enumerate(unseen_texts)], DOCS_SCHEMA
    )
    rows_by_id = collect_by_key(score_quality(docs, model), "doc_id")
    assert [rows_by_id[i].keep for i in range(6)] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_handles_empty_inputs(spark):
    model = fit_quality_model(
        table(spark, [], DOCS_SCHEMA), table(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(table(spark, [], DOCS_SCHEMA), model).count() == 0
    row = score_quality(table(spark, [(1, None, "text")], DOCS_SCHEMA), model).first()
    assert (row.quality_score, row.toxic_score, row.keep) == (0.5, 0.5, True)


def test_held_out_accuracy(spark):
    docs, labels = (
        read_table(spark, get_sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.filter("doc_id % 3 > 0"))
    scored_df = score_quality(docs, model, F.col("source"), F.col("lang"))
    held_out = scored_df.join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    for label in ("quality", "toxic"):
        assert (
            np.mean([(row[f"{label}_score"] > 0.5) == row[label] for row in held_out])
            > 0.98
        )


def test_query_scores_every_document(spark):
    rows_by_id = collect_by_key(
        queries.document_quality(spark, get_sample_dir("sf0.001")), "doc_id"
    )
    assert rows_by_id.keys() == {
        row["doc_id"] for row in sample_rows("documents", "sf0.001")
    }
