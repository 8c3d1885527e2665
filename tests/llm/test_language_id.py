"""Tests for language identification, using two synthetic languages."""

import itertools
import zlib

import numpy as np
import pytest

from ordersentry.llm import queries
from ordersentry.llm.crf import forward_backward
from ordersentry.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_languages,
)
from tests.llm.corpora import sort_rows, generate_text, sample_rows, table
from tests.support import collect_by_key, get_sample_dir

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"north": "aeiklmnst", "south": "aoubdgrsé"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 80, ALPHABETS[lang]), lang)
        for i, lang in enumerate([*ALPHABETS] * 60)
    ]
    edge_cases = [(None, None, "north"), (1, "123", "digits"), (2, "unlabelled", None)]
    return fit_language_model(table(spark, rows + edge_cases, LABELLED_SCHEMA))


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1, 4])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for rows in np.split(np.arange(len(scores)), np.cumsum(lengths)[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(rows))), int)
        weights = np.exp(
            [scores[rows, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[rows, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual_marginals, actual_transition_counts = forward_backward(
        scores, lengths, transitions
    )
    np.testing.assert_allclose(actual_marginals, marginals)
    np.testing.assert_allclose(actual_transition_counts, transition_counts)


def test_transitions_are_learned(model):
    assert model.languages == ("north", "south")
    assert np.diag(model.transitions).min() > np.diag(model.transitions[::-1]).max()


def test_handles_code_switched_and_edge_case_texts(spark, model):
    north, south = (
        generate_text("new", num_words, ALPHABETS[lang])
        for lang, num_words in zip(ALPHABETS, (30, 20))
    )
    rows = [
        (1, f"{north} {south.upper()}, {north}."),
        (2, generate_text(2, 30_000, ALPHABETS["south"])),
    ]
    rows += [(3, None), (4, ""), (5, "12 + 3 = ½ \u0301 😀"), (None, "42 文")]
    predictions = collect_by_key(
        identify_languages(table(spark, rows), model), "doc_id"
    )
    assert [run.lang for run in predictions[1].runs] == ["north", "south", "north"]
    assert (predictions[1].lang_pred, predictions[1].score) == (
        "north",
        pytest.approx(0.75, abs=0.04),
    )
    assert predictions[2].lang_pred == "south" and 0.9 < predictions[2].score <= 1
    assert [predictions[doc_id][1:] for doc_id in (3, 4, 5)] == [("und", 0.0, [])] * 3
    assert predictions[None].lang_pred in ALPHABETS


def test_filter_languages_keeps_full_rows(spark, model):
    north, south = (
        generate_text("new", 30, alphabet) for alphabet in ALPHABETS.values()
    )
    docs = table(
        spark, [(1, north), (1, north), (2, south), (3, f"{north} {south}"), (4, None)]
    )
    filtered_df = filter_languages(docs, model, ["north"], min_score=0.8)
    assert filtered_df.columns == docs.columns
    assert [row.doc_id for row in filtered_df.collect()] == [1, 1]


def test_handles_empty_inputs(spark, model):
    assert identify_languages(table(spark, []), model).count() == 0
    empty_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    actual_df = identify_languages(table(spark, [(1, "text")]), empty_model)
    assert sort_rows(actual_df.collect()) == [(1, "und", 0.0, [])]


def test_query_held_out_accuracy(spark):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    predictions = collect_by_key(
        queries.document_languages(spark, get_sample_dir("sf0.01")), "doc_id"
    )
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert predictions.keys() == labels.keys()
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == held_out
    assert (
        np.mean(
            [predictions[doc_id].lang_pred == labels[doc_id] for doc_id in held_out]
        )
        > 0.98
    )
