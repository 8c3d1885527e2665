"""SMOTE (Chawla et al., 2002): minority oversampling by interpolating between near neighbours."""

from pyspark.sql import DataFrame

from ordersentry.columns import ORDER_ID
from ordersentry.functions.sql import double_literal, literal
from ordersentry.operators.neighbours import find_nearest_neighbours
from ordersentry.operators.running import with_row_number
from ordersentry.operators.sampling import DRAW_BITS, ClassCounts
from ordersentry.sources.storage import create_local_dataframe, materialize

NUM_NEIGHBOURS = 5
PROBLEMS_PER_100_NORMAL = 15

# Approximate nearest neighbours work just as well for interpolation and are much cheaper to find.
NEIGHBOUR_MISS_RATE = 0.03

_SCHEMA = (
    "synthetic_id bigint, base_order_id string, neighbour_order_id string, gap double, "
    "vector array<double>"
)


def get_synthetic_count(counts: ClassCounts) -> int:
    """Count the rows needed to raise positives to 15% of negatives; 0 with too few neighbours."""
    shortfall = counts[0] * PROBLEMS_PER_100_NORMAL // 100 - counts[1]
    return max(shortfall, 0) if counts[1] > NUM_NEIGHBOURS else 0


def generate_synthetic_samples(
    positives_df: DataFrame,
    counts: ClassCounts,
    seed: int,
    miss_rate: float = NEIGHBOUR_MISS_RATE,
) -> DataFrame:
    """Generate vectors by interpolating between a positive and one of its five nearest neighbours.

    ``positives_df`` has an ``order_id`` and a ``vector`` array without nulls; ``counts`` holds the
    row count per class. The output's ``gap`` is the random interpolation factor. All random draws
    are hashes of the seed and ``synthetic_id``, so they are deterministic across reruns and task
    retries. A ``miss_rate`` of 0 makes the neighbour search exact.
    """
    spark = positives_df.sparkSession
    synthetic_count = get_synthetic_count(counts)
    if not synthetic_count:
        return create_local_dataframe(spark, [], _SCHEMA)
    points_df = positives_df.select(ORDER_ID, "vector")
    points_df = materialize(
        with_row_number(points_df, "id", [ORDER_ID], at_most=counts[1])
    )

    def random_int_expr(salt: str, upper_bound: int) -> str:
        return f"pmod(xxhash64({literal(f'{salt}/{seed}')}, id), {upper_bound}L)"

    draws_df = spark.range(1, synthetic_count + 1).selectExpr(
        "id AS synthetic_id",
        f"1 + {random_int_expr('base', counts[1])} AS id",
        f"int({random_int_expr('neighbour', NUM_NEIGHBOURS)}) AS choice",
        f"{random_int_expr('gap', 1 << DRAW_BITS)} / {double_literal(1 << DRAW_BITS)} AS gap",
    )
    base_ids_df = draws_df.select("id").distinct()
    neighbours_df = find_nearest_neighbours(
        points_df.select("id", "vector"), NUM_NEIGHBOURS, miss_rate, base_ids_df
    )
    base_vectors_df = points_df.selectExpr(
        "id", f"{ORDER_ID} AS base_order_id", "vector AS base"
    )
    neighbour_vectors_df = points_df.selectExpr(
        "id AS other_id", f"{ORDER_ID} AS neighbour_order_id", "vector"
    )
    sampled_bases_df = draws_df.join(neighbours_df, "id").join(base_vectors_df, "id")
    pairs_df = sampled_bases_df.selectExpr("*", "neighbours[choice] AS other_id").join(
        neighbour_vectors_df, "other_id"
    )
    return pairs_df.selectExpr(
        "synthetic_id",
        "base_order_id",
        "neighbour_order_id",
        "gap",
        "zip_with(base, vector, (a, b) -> a + gap * (b - a)) AS vector",
    )
