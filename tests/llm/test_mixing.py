"""Tests for mixing sources according to target weights."""

import itertools
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordersentry.llm import queries
from ordersentry.llm.mixing import fit_budget, mix_sources, plan_mix
from tests.llm.corpora import sort_rows, sample_rows, table
from tests.support import get_sample_dir

DOCS_SCHEMA = "doc_id long, source string, text string"


def redistribute_targets(sizes, weights, budget):
    targets = {}
    while remaining_sources := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[s] for s in remaining_sources
        )
        capped = {
            s: 2 * sizes[s]
            for s in remaining_sources
            if scale * weights[s] > 2 * sizes[s]
        }
        targets |= capped or {s: scale * weights[s] for s in remaining_sources}
    return targets


def compute_min_target_error(sizes, target):
    """Return the minimum absolute error achievable with full epochs plus a subset of documents."""
    subset_sums = {0}
    for size in sizes:
        subset_sums |= {total + size for total in subset_sums}
    return min(
        abs(epochs * sum(sizes) + total - target)
        for total in subset_sums
        for epochs in (0, 1)
    )


def assert_targets_are_met(plan, rows):
    sizes, sampled_sizes = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, itertools.cycle([3, 1, 2])))
    targets = redistribute_targets(sizes, weights, 1.5 * sizes.total())
    assert len(plan) == len(rows)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        min_error = compute_min_target_error(
            [row.size for row in plan if row.source == source], target
        )
        assert abs(sampled_sizes[source] - target) == pytest.approx(min_error)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 5), min_size=1, max_size=5),
    st.floats(0, 1),
)
def test_knapsack_finds_nearest_sum(counts_by_size, share):
    sizes, counts = np.array(sorted(counts_by_size.items(), reverse=True)).T
    budget = int(share * (sizes @ counts))
    quotas = fit_budget(sizes, counts, budget, seed=0)
    subset_sums = (
        np.array(list(itertools.product(*(range(count + 1) for count in counts))))
        @ sizes
    )
    assert ((0 <= quotas) & (quotas <= counts)).all()
    assert abs(sizes @ quotas - budget) == np.abs(subset_sums - budget).min()


@pytest.mark.parametrize("share", [0.001, 0.4, 0.999])
def test_meets_large_budget_exactly_and_preserves_size_distribution(share):
    sizes = np.arange(20_000, 0, -1)
    counts = 10**9 // sizes**2 + 1
    budget = int(share * (sizes @ counts))
    quotas = fit_budget(sizes, counts, budget, seed=1)
    assert sizes @ quotas == budget
    assert quotas.sum() / counts.sum() == pytest.approx(share, rel=0.02)


def test_edge_cases_meet_targets_regardless_of_row_order(spark, any_layout):
    rows = [(i, "hot", "same four word text") for i in range(150)]
    sources = ["Z", "a", "\uff5e", "\U0001f600", None, ""]
    rows += [
        (200 + i, sources[i % 6], "w " * (i % 17) * (1 + i % 6)) for i in range(200)
    ]
    rows += [
        (1, "void", None),
        (2, "void", " "),
        (None, "a", "x"),
        *[(3, "a", "y z")] * 2,
    ]
    plan = plan_mix(table(spark, rows, DOCS_SCHEMA), **queries.MIX_CONFIG).collect()
    assert_targets_are_met(plan, rows)
    reversed_input_plan = plan_mix(
        table(spark, rows[::-1], DOCS_SCHEMA), **queries.MIX_CONFIG
    ).collect()
    assert sort_rows(plan) == sort_rows(reversed_input_plan)


def test_mix_sources_upsamples_full_rows_by_named_weights(spark):
    rows = [
        (1, "a", "w " * 100_000),
        (2, "b", "left out"),
        (3, None, "x"),
        (3, None, "x"),
    ]
    docs = table(spark, rows, DOCS_SCHEMA)
    mixed_df = mix_sources(docs, {"a": 1, None: 1.0}, budget=5, max_epochs=3)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 3, 3: 6}


def test_handles_empty_input(spark):
    assert plan_mix(table(spark, [], DOCS_SCHEMA), [1]).count() == 0


def test_query_meets_targets(spark):
    rows = [
        (row["doc_id"], row["source"], row["text"]) for row in sample_rows("documents")
    ]
    assert_targets_are_met(
        queries.source_mix(spark, get_sample_dir("sf0.01")).collect(), rows
    )
