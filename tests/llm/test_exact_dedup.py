"""Tests for sort-based exact deduplication."""

import hashlib

import pytest
from ordersentry.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_space,
)
from tests.llm.corpora import sort_rows, generate_text, table

LONG_TEXT = generate_text(1, 200_000)
ROWS = [
    *((doc_id, "the hot text") for doc_id in range(100, 200)),
    *((doc_id, generate_text(doc_id % 30, 12)) for doc_id in range(200, 300)),
    *[
        (1, None),
        (2, ""),
        (3, " "),
        (4, LONG_TEXT + "a"),
        (5, LONG_TEXT + "b"),
        (6, LONG_TEXT + "a"),
    ],
    *[
        (7, "twice"),
        (7, "twice"),
        (7, "other"),
        (None, "twice"),
        (None, "no id"),
        (-(2**63), "é"),
    ],
]


def brute_force(rows, choose):
    seen_texts = set()
    for doc_id, text in rows:
        text = text or ""
        matching_ids = [
            other_id for other_id, other_text in rows if (other_text or "") == text
        ]
        keep_id = choose(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        is_canonical = doc_id == keep_id and text not in seen_texts
        if is_canonical:
            seen_texts.add(text)
        yield doc_id, keep_id, len(matching_ids), is_canonical, hashlib.sha256(
            text.encode()
        ).hexdigest()


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_matches_brute_force(spark, any_layout, keep, choose):
    actual = find_exact_duplicates(table(spark, ROWS), keep=keep).collect()
    assert sort_rows(actual) == sort_rows(brute_force(ROWS, choose))


def test_deduplicates_by_normalized_text_and_preserves_columns(spark):
    docs_df = table(
        spark,
        [(2, "A  b"), (1, "a b\n"), (1, "a b\n"), (None, "c"), (3, None), (4, "")],
    )
    deduplicated_df = drop_exact_duplicates(docs_df, fold_case_and_space)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, "a b\n"), (3, None), (None, "c")]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == expected


def test_handles_empty_input(spark):
    assert find_exact_duplicates(table(spark, [])).count() == 0
