"""Tests for the Jaccard similarity join and connected components."""

import itertools
import random

from ordersentry.llm import components, jaccard_join, queries
from ordersentry.llm.components import connected_components
from ordersentry.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from ordersentry.sources.storage import create_local_dataframe
from tests.llm.corpora import (
    replace_random_words,
    sort_rows,
    generate_text,
    sample_rows,
    table,
)
from tests.support import get_sample_dir


def get_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def links(rows, similarity=SimilarityConfig()):
    shingle_sets = [
        (i, get_shingles(text, similarity.words)) for i, text in rows if i is not None
    ]
    for (id_a, a), (id_b, b) in itertools.combinations(shingle_sets, 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        ):
            yield max(id_a, id_b), min(id_a, id_b), overlap / (
                len(a) + len(b) - overlap
            )


def brute_force(rows):
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for id_a, id_b, _ in links(rows):
        min_root, max_root = sorted((roots[id_a], roots[id_b]))
        roots = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in roots.items()
        }
    return [(doc_id, len(get_shingles(text)), roots[doc_id]) for doc_id, text in rows]


def test_clusters_match_brute_force(spark, any_layout):
    base_text = generate_text("base", 90)
    long_text = generate_text("long", 40_000)
    chain_words = generate_text("chain", 200).split()
    rows = [
        # Variants near the similarity threshold, a chain of overlapping texts, and shared boilerplate.
        *((100 + i, replace_random_words(base_text, i, i % 4)) for i in range(60)),
        *(
            (300 - 7 * i % 20, " ".join(chain_words[5 * i : 5 * i + 60]))
            for i in range(20)
        ),
        *(
            (400 + i, generate_text("footer", 50) + " " + generate_text(i, 4 + i))
            for i in range(20)
        ),
        *[(1, None), (2, ""), (3, " \n"), (4, "A b"), (5, "a\tB "), (6, "É"), (7, "é")],
        *[
            (8, "1 2 3 4 5 6 7"),
            (9, "1 2 3 4 5 6 7 8"),
            (10, long_text),
            (11, replace_random_words(long_text, 0, 500)),
        ],
        *[(12, "twice"), (12, "twice"), (None, "twice"), (13, "a\u00a0b")],
    ]
    actual = cluster_near_duplicates(table(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(brute_force(rows))


def test_pairs_match_brute_force(spark, spread_out):
    rng = random.Random(0)
    similarity = SimilarityConfig(words=1, percent=60)
    texts = {
        " ".join(sorted(rng.sample("abcdefghijkl", rng.randint(1, 10))))
        for _ in range(60)
    }
    rows = list(enumerate(sorted(texts)))
    actual = find_similar_pairs(table(spark, rows), similarity).collect()
    assert sort_rows(actual) == sort_rows(links(rows, similarity))


def test_skips_comparing_dissimilar_texts_with_shared_template(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_tile_links", None)
    rows = [
        (i, f"{generate_text('template', 84)} {generate_text(i, 20)}")
        for i in range(200)
    ]
    assert (
        cluster_near_duplicates(table(spark, rows))
        .filter("doc_id = component_id")
        .count()
        == 200
    )


def test_connected_components_on_long_chain_and_star_graph(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 10)
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    actual_df = connected_components(
        create_local_dataframe(spark, edges, "node long, parent long")
    )
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    base_text = generate_text(0, 100)
    docs = table(
        spark,
        [
            (3, base_text),
            (2, replace_random_words(base_text, 1, 1)),
            (4, None),
            (5, "x"),
            (5, "x"),
            (None, "x"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == [
        (2,),
        (4,),
        (5,),
        (None,),
    ]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(table(spark, [])).count() == 0


def test_query_matches_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    actual = queries.near_duplicate_classes(spark, get_sample_dir("sf0.01")).collect()
    assert sort_rows(actual) == sort_rows(brute_force(rows))
