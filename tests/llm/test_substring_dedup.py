"""Tests for substring deduplication and the underlying suffix array routines."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordersentry.llm import queries, substring_dedup
from ordersentry.llm.census import Shards
from ordersentry.llm.substring_dedup import remove_duplicate_substrings
from ordersentry.llm.suffixes import (
    bounded_lcp_array,
    burrows_wheeler_transform,
    suffix_array,
)
from tests.llm.corpora import (
    replace_random_words,
    sort_rows,
    generate_text,
    sample_rows,
    table,
)
from tests.support import get_sample_dir


def brute_force(rows, width):
    ranked_texts = [
        (2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked_texts):
        for start in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[start : start + width], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked_texts):
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                duplicate_mask[start : start + width] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = bytes(itertools.compress(data, ~duplicate_mask))
        yield doc_id, len(data), list(
            zip(boundaries[::2], boundaries[1::2])
        ), kept_bytes


def assert_matches_brute_force(spark, rows, width):
    result_rows = remove_duplicate_substrings(table(spark, rows), width).collect()
    actual = [
        (r.doc_id, r.n_bytes, [*map(tuple, r.spans)], bytes(r.kept))
        for r in result_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, width))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=80), st.integers(1, 30)
)
def test_bounded_lcp_array_returns_common_prefix_lengths(symbols, limit):
    data = np.array(symbols, np.uint8)
    suffix_order = suffix_array(data, limit)
    prefixes = [
        data.take(range(start, start + limit), mode="wrap").tolist()
        for start in suffix_order
    ]
    assert prefixes == sorted(prefixes)
    expected = [
        np.cumprod(np.equal(a, b)).sum() for a, b in itertools.pairwise(prefixes)
    ]
    assert bounded_lcp_array(
        burrows_wheeler_transform(data, suffix_order), limit
    ).tolist() == [0, *expected]


def test_edge_cases_match_brute_force(spark, any_layout):
    passage = generate_text("passage", 40)
    long_text = generate_text("long", 30_000)
    rows = [
        *(
            (
                i,
                f"{generate_text(i, 9)} {replace_random_words(passage, i, i % 3)} {generate_text(-i, 5)}",
            )
            for i in range(20, 80)
        ),
        *[(1, None), (2, ""), (3, passage[:49]), (4, passage[:50]), (5, passage[:50])],
        *[
            (6, long_text),
            (7, long_text[70_000:150_000]),
            (8, "é" * 200),
            (9, "x" + "é" * 40),
        ],
        *[
            (10, generate_text(0, 20) * 2),
            (11, generate_text(1, 20)),
            (11, generate_text(1, 20)),
            (None, passage),
        ],
        # Document 14 is 12 and 13 concatenated, but matches must not cross document boundaries.
        *[(12, "k" * 30), (13, "l" * 30), (14, "k" * 30 + "l" * 30)],
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("width", [1, 11])
def test_dense_random_duplicates_match_brute_force(spark, spread_out, width):
    rng = random.Random(width)
    rows = [(i, "".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(80)]
    assert_matches_brute_force(spark, rows, width)


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(table(spark, [])).count() == 0


def test_query_matches_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents", "sf0.001")]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force(rows, 50)
    ]
    actual = queries.repeated_passages(spark, get_sample_dir("sf0.001")).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_deduplicates_common_passage_across_blocks_without_join(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(substring_dedup, "COMMON_LEVEL", 1)
    rows = [
        (i, f"{generate_text(i, 600)} {generate_text('common', 30) * 3}")
        for i in range(30)
    ]
    substring_dedup._find_duplicate_spans(Shards.of(table(spark, rows)), 50).explain()
    assert "Join" not in capsys.readouterr().out
    assert_matches_brute_force(spark, rows, 50)
