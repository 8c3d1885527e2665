"""Tests for winnowing-based benchmark decontamination."""

import random
import re
from ordersentry.llm.decontamination import find_contamination, drop_contaminated
from tests.llm.corpora import sort_rows, generate_text, table

ITEMS_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items, window_size):
    ngram_index = {}
    for item_id, text in items:
        item_words = words(text)
        width = min(window_size, len(item_words))
        for start in range(len(item_words) - width + 1 if item_words else 0):
            ngram_index.setdefault(tuple(item_words[start : start + width]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        doc_words = words(text)
        matched_positions = set()
        matched_item_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(doc_words) - width + 1):
                if item_ids := ngram_index.get(tuple(doc_words[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    matched_item_ids.update(item_ids - {None})
        yield doc_id, len(doc_words), len(matched_positions), sorted(
            matched_item_ids
        ), bool(matched_positions)


def assert_matches_brute_force(spark, rows, items, window_size=10):
    result_df = find_contamination(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA), window_size
    ).drop("spans")
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force(rows, items, window_size)
    )


def test_edge_cases_match_brute_force(spark, any_layout):
    item_words = generate_text("item", 30).split()
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (2, "Two WORDS"),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, "la " * 12), (None, generate_text("anonymous", 10))]
    rows = [
        *((10 + n, f"x {' '.join(item_words[n : 2 * n])} y") for n in range(8, 14)),
        *[
            (1, None),
            (2, ""),
            (3, "two, words; TWO\0words\x7f😀"),
            (4, "la " * 9),
            (5, "la " * 500),
        ],
        *[
            (6, generate_text(6, 50_000) + " " + "_".join(item_words).upper()),
            (7, generate_text("anonymous", 10)),
        ],
        *[(8, "two words"), (8, "two words"), (8, "twoéwords"), (None, "two words")],
    ]
    assert_matches_brute_force(spark, rows, items)


def test_handles_hash_ties_with_two_word_vocabulary(spark):
    rng = random.Random(0)
    items = [
        (i, " ".join(rng.choices("ab", k=size)))
        for i, size in enumerate([7, 10, 14, 20, 30])
    ]
    rows = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 80)))) for i in range(150)]
    assert_matches_brute_force(spark, rows, items)


def test_handles_skew_from_common_passage(spark, spread_out):
    passage = generate_text("passage", 25)
    items = [
        (1, passage),
        (2, f"{generate_text('lead', 8)} {passage}"),
        (3, generate_text("rare", 12)),
    ]
    rows = [
        (
            n,
            f"{generate_text(n, n % 9)} {passage if n % 4 else ''} {generate_text(-n, 5)}",
        )
        for n in range(300)
    ]
    assert_matches_brute_force(spark, [*rows, (300, generate_text("rare", 12))], items)


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs_df = table(
        spark,
        [(1, "a known phrase here"), (1, "clean"), (None, "known phrase"), (2, None)],
    )
    clean_df = drop_contaminated(
        docs_df, table(spark, [(1, "known phrase")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == [
        (1, "clean"),
        (2, None),
    ]


def test_handles_empty_inputs(spark):
    assert_matches_brute_force(spark, [], [(1, "an item")])
    assert_matches_brute_force(spark, [(1, "a text")], [])
