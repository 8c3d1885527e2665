"""Mix sources to target weights, meeting each source's word budget by subset-sum fitting.

Each source is repeated for as many full epochs as its target allows. The remainder is sampled
using a histogram of exact document lengths. Most of it is allocated proportionally, preserving the
source's length distribution, and a bounded knapsack over the counts fills the rest exactly. Each
length's quota is then selected in seeded random order. A source of ``n`` words has fewer than
``sqrt(2n)`` distinct lengths, which bounds the work of the single task that processes it.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersentry.llm.frames import (
    skew_join_groups,
    one_row_per_key,
    or_empty,
    row_key,
    stored,
    materialise_result,
)
from ordersentry.operators.running import with_row_number, with_running_totals

WORD = r"[^\x20\x09-\x0D]+"
# Words reserved for the knapsack per attempt. After a miss, a larger reserve gives it more options.
KNAPSACK_WORDS = (1 << 14, 1 << 17, 1 << 20)
_QUOTA_SCHEMA = "source string, size long, count long, source_size long, target double, epochs long, quota long"

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The mix has ``budget`` times the corpus word count. ``weights`` is either a mapping from source
    to weight (unlisted sources get 0) or a sequence cycled over the sources in code point order,
    nulls last. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources by weight. A target is met exactly unless the remaining
    document lengths cannot sum to it.

    Returns one row per input row: ``doc_id``, ``source``, its ``size`` in words, ``source_size``,
    the source's ``target``, and the ``copies`` and words ``taken``. Null is treated as a regular
    source; texts that are null or have no words have size 0 and are never sampled. Duplicate rows
    count as separate documents. Results depend on the seed but not on row order. Other columns are
    ignored, and empty input returns no rows.
    """
    plan = _plan(docs, weights, budget, max_epochs, seed)
    return plan.selectExpr(
        "key.id AS doc_id", "* EXCEPT (key)", "copies * size AS taken"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus with all columns, replicating each row as ``plan_mix`` specifies."""
    plan = _plan(docs, weights, budget, max_epochs, seed).filter("copies > 0")
    copies_by_key = plan.groupBy("key").agg(F.sum("copies").alias("copies"))
    sampled_docs = one_row_per_key(
        docs, row_key("doc_id", "source", "text"), copies_by_key
    )
    return sampled_docs.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _plan(
    docs: DataFrame, weights: Weights, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget < 0 or max_epochs < 0:
        raise ValueError(
            "A mix needs weights, and no weight, budget or epoch limit below 0"
        )

    def build_plan() -> DataFrame:
        word_count = F.regexp_count(or_empty("text"), F.lit(WORD)).cast("long")
        key = row_key("doc_id", "source", "text")
        doc_sizes = stored(
            docs.select(key.alias("key"), "source", word_count.alias("size"))
        )
        histogram = stored(doc_sizes.groupBy("source", "size").count())
        targets = _compute_source_targets(histogram, weights, budget, max_epochs)
        quotas = stored(
            histogram.join(targets, F.expr("source <=> name"))
            .withColumn(
                "seed", F.shiftrightunsigned(F.xxhash64("source", F.lit(seed)), 1)
            )
            .groupBy("name")
            .applyInArrow(_allocate_source_quotas, _QUOTA_SCHEMA)
        )
        sample_hash = f"xxhash64(key, {int(seed)}L)"
        ranked = with_running_totals(
            doc_sizes,
            ["source", "size"],
            [sample_hash, "key"],
            {"rank": "1"},
            stored=True,
        )
        group = F.struct("source", "size").alias("group")
        docs_with_quotas = skew_join_groups(
            ranked.select(group, "key", "rank"),
            quotas.select(group, "*"),
            "group",
            "count",
            "rank",
        )
        copies = "IF(size = 0, 0, epochs + IF(rank < quota, 1, 0)) AS copies"
        return docs_with_quotas.selectExpr(
            "key", "source", "size", "source_size", "target", copies
        )

    return materialise_result(docs.sparkSession, build_plan)


def _compute_source_targets(
    histogram: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Return the ``name``, ``source_size`` and ``target`` word count of each source.

    Uses water-filling: sources reach the epoch cap in order of size per unit weight. For each
    source, assuming that all earlier ones are capped gives a candidate level of words per unit
    weight for the rest. The true level is the maximum of these candidates.
    """
    sources = histogram.groupBy("source").agg(
        F.expr("sum(size * count) AS source_size")
    )
    if isinstance(weights, Mapping):
        entries = [
            F.lit(part)
            for item in weights.items()
            if item[0] is not None
            for part in item
        ]
        mapped_weight = F.create_map(*entries).cast("map<string, double>")[
            F.col("source")
        ]
        weight = F.when(F.isnull("source"), weights.get(None)).otherwise(mapped_weight)
    else:
        sources = with_row_number(sources, "number", ["source IS NULL", "source"])
        weight = F.get(
            F.lit([*map(float, weights)]), F.expr(f"int((number - 1) % {len(weights)})")
        )
    weight = F.coalesce(weight.cast("double"), F.lit(0.0))
    sources = stored(sources.select("source", "source_size", weight.alias("weight")))

    num_sources, total_words = sources.agg(F.count("*"), F.sum("source_size")).first()
    # Sum in reverse order so that a small remaining weight loses no precision to a large total.
    running_totals = with_running_totals(
        sources.filter("weight > 0"),
        [],
        ["-source_size / weight", "source"],
        {"later_size": "source_size", "later_weight": "weight"},
        {"weighted_size": "source_size"},
        at_most=num_sources,
    )
    capped_words = max_epochs * F.expr("weighted_size - later_size - source_size")
    level = (budget * (total_words or 0) - capped_words) / F.expr(
        "weight + later_weight"
    )
    max_level = running_totals.agg(F.max(level)).first()[0] or 0.0
    target = F.least(
        F.col("weight") * max_level, F.col("source_size") * float(max_epochs)
    )
    return sources.select(
        F.col("source").alias("name"), "source_size", target.alias("target")
    )


def _allocate_source_quotas(histogram: pa.Table) -> pa.Table:
    histogram = histogram.sort_by([("size", "descending")])
    first_row = histogram.slice(0, 1).to_pylist()[0]
    source_size = first_row["source_size"]
    target = first_row["target"]
    seed = first_row["seed"]
    epochs = round(target) // max(source_size, 1)
    residual = target - epochs * source_size
    quotas = fit_budget(
        histogram["size"].to_numpy(), histogram["count"].to_numpy(), residual, seed
    )
    result = histogram.select(["source", "size", "count", "source_size", "target"])
    result = result.append_column("epochs", pa.repeat(epochs, len(result)))
    return result.append_column("quota", [quotas])


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: float, seed: int
) -> np.ndarray:
    """Return the per-size document quotas closest to the budget. ``sizes`` must be descending."""
    rng, attempts = np.random.default_rng(seed), []
    for reserve in KNAPSACK_WORDS:
        quotas = np.zeros_like(counts)
        if budget > reserve:
            quotas = _allocate_proportionally(
                sizes, counts, round(budget), reserve, rng
            )
        attempts.append(
            quotas
            + _solve_knapsack(sizes, counts - quotas, budget - sizes @ quotas, rng)
        )
        if sizes @ attempts[-1] == round(budget) or budget <= reserve:
            break
    return min(attempts, key=lambda quotas: abs(sizes @ quotas - budget))


def _allocate_proportionally(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: int,
    reserve: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Allocate ``budget - reserve`` proportionally, carrying rounding error to smaller sizes."""
    quotas = np.zeros_like(counts)
    remaining_words = int(sizes @ counts)
    for index, (size, count) in enumerate(
        zip(sizes[sizes > 0].tolist(), counts.tolist())
    ):
        fraction = max(budget - reserve, 0) / remaining_words
        remaining_words -= size * count
        proportional_quota = min(int(count * fraction + rng.random()), budget // size)
        # Cover the words that shorter documents cannot supply. If the budget cannot be met
        # exactly, round in the direction with the smaller error.
        shortfall = budget - remaining_words
        min_quota = -(-shortfall // size)
        if min_quota * size - budget > shortfall - (min_quota - 1) * size:
            min_quota -= 1
        quotas[index] = quota = min(max(proportional_quota, min_quota, 0), count)
        budget -= size * quota
    return quotas


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: float, rng: np.random.Generator
) -> np.ndarray:
    """Return per-size counts for the subset whose total is closest to the budget.

    Uses binary splitting: documents of equal size are grouped into bundles of 1, 2, 4, ...
    """
    quotas = np.zeros_like(counts)
    target = round(budget)
    if target <= 0:
        return quotas
    max_sum = target + min(target, int(sizes.max()))
    bundles = []
    for index in np.flatnonzero(sizes > 0):
        remaining = min(counts[index], max_sum // sizes[index])
        num_docs = 1
        while remaining > 0:
            bundles.append((index, min(num_docs, remaining)))
            remaining = remaining - num_docs
            num_docs = 2 * num_docs

    reachable = np.zeros(max_sum + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(max_sum + 1, np.int32)
    for bundle_index in rng.permutation(len(bundles)):
        index, num_docs = bundles[bundle_index]
        num_words = sizes[index] * num_docs
        new_sums = num_words + np.flatnonzero(
            reachable[:-num_words] & ~reachable[num_words:]
        )
        reachable[new_sums], last_bundle[new_sums] = True, bundle_index
        if reachable[target]:
            break

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    while total:
        index, num_docs = bundles[last_bundle[total]]
        quotas[index] += num_docs
        total -= sizes[index] * num_docs
    return quotas
