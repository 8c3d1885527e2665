"""Distributed k-nearest-neighbour search that avoids an all-pairs comparison.

Points are clustered into regions around k-means centroids, and each region into cells, so
assigning a point takes about 2 * sqrt(number of cells) comparisons. Each query first searches its
own cell to bound the search radius, and then only the cells that intersect that radius. Large
cells are searched in fixed-size blocks, and identical query vectors are deduplicated.
"""

import math

import numpy as np
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersentry.functions.sql import aggregate, with_columns, double_literal
from ordersentry.kernels.arrays import to_matrix
from ordersentry.kernels.distances import (
    Cells,
    nearest_in_block,
    with_candidate_cells,
    assign_cells,
)
from ordersentry.sources.storage import materialize

CELL_ROWS = 1024
# The centroids are broadcast. Beyond either limit, cells grow in size rather than in number.
MAX_CELLS = 1 << 19
MAX_CENTROID_BYTES = 128 << 20
BLOCK_ROWS = 4096
CALIBRATION_POINTS = 512
_SAMPLED_ROWS_PER_CENTROID = 64
_REFINEMENT_ITERATIONS = 3

_CELL_ASSIGNMENT_SCHEMA = (
    "id bigint, vector array<double>, spot string, copy int, cell bigint"
)


def find_nearest_neighbours(
    points: DataFrame, k: int, miss_rate: float = 0.0, asking: DataFrame | None = None
) -> DataFrame:
    """Return ``id`` and ``neighbours``, the ids of the ``k`` nearest other points, nearest first.

    ``points`` must be materialized, with a unique bigint ``id`` and a ``vector`` array without
    nulls. ``asking``, a DataFrame of ``id``, restricts the queries; all points remain candidates.

    By default the result is exact. With a ``miss_rate``, an exact search on a deterministic
    sample first calibrates the search radius to a recall of ``1 - miss_rate`` on that sample.
    The calibration is then applied to all queries.
    """
    k_with_self, rows = k + 1, points.count()

    # Identical vectors share a 128-bit fingerprint, ``spot``. Only the first k + 1 duplicates can
    # be among any point's nearest neighbours, and the first serves as the query for all of them.
    points = with_columns(
        points, {"spot": "hex(xxhash64(vector)) || '/' || hex(xxhash64(1, vector))"}
    )
    numbered = with_columns(
        points, {"copy": "row_number() OVER (PARTITION BY spot ORDER BY id)"}
    )
    candidates = numbered.filter(f"copy <= {k_with_self}").select(
        "id", "vector", "spot", "copy"
    )

    cells = _broadcast_cells(points, _fit_cells(points, rows))
    candidates = materialize(_assign_cells(candidates, cells, _CELL_ASSIGNMENT_SCHEMA))
    queries = candidates.filter("copy = 1")
    if asking is not None:
        points = materialize(
            points.join(asking, "id", "left_semi").select("id", "spot")
        )
        requested_queries = queries.join(
            points.select("spot").distinct(), "spot", "left_semi"
        )
        queries = materialize(requested_queries.select(candidates.columns))
    matches = _search_within_radius(queries, candidates, cells, k_with_self, miss_rate)

    nearest_agg = {
        "nearest": "sort_array(collect_list(struct(distance, neighbour))).neighbour"
    }
    nearest_by_fingerprint = queries.join(
        aggregate(matches.groupBy("id"), nearest_agg), "id"
    )
    return points.join(
        nearest_by_fingerprint.select("spot", "nearest"), "spot"
    ).selectExpr("id", f"slice(array_remove(nearest, id), 1, {k}) AS neighbours")


def _search_within_radius(
    queries: DataFrame,
    candidates: DataFrame,
    cells: Broadcast,
    k: int,
    miss_rate: float,
) -> DataFrame:
    """Search each query's own cell, then the cells that could contain closer neighbours."""
    own_cell_matches = materialize(_search_cells(queries, candidates, k))
    if len(Cells(*cells.value).centres) == 1:
        return own_cell_matches
    radius = f"IF(count(*) = {k}, max(distance), {double_literal(math.inf)})"
    bounded_queries = queries.join(
        aggregate(own_cell_matches.groupBy("id"), {"radius": radius}), "id"
    )

    def build_probes(query_df: DataFrame, radius_factor: float) -> DataFrame:
        candidate_cells = query_df.mapInArrow(
            lambda batches: with_candidate_cells(
                batches, Cells(*cells.value), radius_factor
            ),
            f"{_CELL_ASSIGNMENT_SCHEMA}, radius double, cells array<bigint>, reaches array<double>",
        )
        explode_expr = "inline(arrays_zip(cells, reaches)) AS (cell, reach)"
        return materialize(candidate_cells).selectExpr("id", "vector", explode_expr)

    def refine_matches(matches: DataFrame, probes: DataFrame) -> DataFrame:
        return _keep_k_nearest(
            matches.unionByName(_search_cells(probes, candidates, k)), k
        )

    radius_factor = 1.0
    if miss_rate:
        sample = materialize(
            bounded_queries.orderBy(F.xxhash64("id")).limit(CALIBRATION_POINTS)
        )
        sample_probes = build_probes(sample, radius_factor)
        exact_knn = refine_matches(
            own_cell_matches.join(sample, "id", "left_semi"), sample_probes
        )
        knn_cells = exact_knn.join(
            candidates.selectExpr("id AS neighbour", "cell"), "neighbour"
        )
        required_factors = (
            knn_cells.join(sample_probes, ["id", "cell"]).select("reach").collect()
        )
        max_misses = int(miss_rate * sample.count() * (k - 1))
        radius_factor = max(
            [
                0.0,
                *sorted((row.reach for row in required_factors), reverse=True)[
                    max_misses:
                ],
            ]
        )
    return refine_matches(
        own_cell_matches, build_probes(bounded_queries, radius_factor)
    )


def _fit_cells(points: DataFrame, rows: int) -> Cells:
    """Fit cells of about ``CELL_ROWS`` points. The choice of cells never affects exact results."""
    first_vector = np.array([points.first().vector])
    num_cells = min(
        rows // CELL_ROWS, MAX_CELLS, MAX_CENTROID_BYTES // first_vector.nbytes
    )
    if num_cells < 2:
        return Cells.around(first_vector, first_vector)

    def sample_points(size: int) -> DataFrame:
        in_sample = f"xxhash64(id) / {double_literal(2**64)} + 0.5D < {double_literal(size / rows)}"
        return (
            points.filter(in_sample).select("spot", "vector").dropDuplicates(["spot"])
        )

    num_regions = math.ceil(math.sqrt(num_cells))
    region_sample = sample_points(num_regions * _SAMPLED_ROWS_PER_CENTROID)
    sorted_sample = region_sample.repartition(
        math.ceil(num_regions / 16), "spot"
    ).sortWithinPartitions("spot")
    vectors = sorted_sample.select(array_to_vector("vector").alias("features"))
    model = KMeans(k=num_regions, initMode="random", maxIter=5, seed=1).fit(vectors)
    regions = np.unique(model.clusterCenters(), axis=0)

    def build_cells(centroids_df: DataFrame) -> Cells:
        centroids = centroids_df.select("vector").toArrow()["vector"]
        return Cells.around(
            regions, to_matrix(centroids) if len(centroids) else regions
        )

    # Seed centroids from a sample so dense regions get more cells, then run Lloyd iterations.
    cells = build_cells(sample_points(num_cells))
    cell_sample = materialize(sample_points(num_cells * _SAMPLED_ROWS_PER_CENTROID))
    mean_vector = vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias(
        "vector"
    )
    for _ in range(_REFINEMENT_ITERATIONS):
        broadcast_cells = _broadcast_cells(points, cells)
        assignments = _assign_cells(
            cell_sample.select("vector"),
            broadcast_cells,
            "vector array<double>, cell bigint",
        )
        cells = build_cells(assignments.groupBy("cell").agg(mean_vector))
        broadcast_cells.unpersist()
    return cells


def _broadcast_cells(points: DataFrame, cells: Cells) -> Broadcast:
    return points.sparkSession.sparkContext.broadcast(tuple(cells))


def _assign_cells(points: DataFrame, cells: Broadcast, schema: str) -> DataFrame:
    return points.mapInArrow(
        lambda batches: assign_cells(batches, Cells(*cells.value)), schema
    )


def _search_cells(probes: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Search each probed cell in query/candidate block pairs, so a task holds at most two blocks."""

    def count_blocks(df: DataFrame, name: str) -> DataFrame:
        return aggregate(df.groupBy("cell"), {name: f"ceil(count(*) / {BLOCK_ROWS})"})

    # One row per cell, so MAX_CELLS bounds the broadcast size.
    block_counts = F.broadcast(
        count_blocks(probes, "across").join(count_blocks(candidates, "down"), "cell")
    )

    def assign_blocks(
        df: DataFrame, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        return df.join(block_counts, "cell").selectExpr(
            "id",
            "vector",
            "cell",
            f"pmod(xxhash64(id), {hash_axis}) AS {hash_axis}",
            f"explode(sequence(0L, {replication_axis} - 1)) AS {replication_axis}",
        )

    left = assign_blocks(probes, "across", "down")
    right = assign_blocks(candidates, "down", "across")
    return _keep_k_nearest(
        _search_blocks(left, right, ["cell", "across", "down"], k), k
    )


def _search_blocks(
    queries: DataFrame, candidates: DataFrame, block: list[str], k: int
) -> DataFrame:
    # Re-alias the columns to avoid ambiguous references when both sides share a source DataFrame.
    columns = [*block, "id", "vector"]
    inputs = (df.select(*columns).toDF(*columns) for df in (queries, candidates))
    left, right = (df.groupBy(*block) for df in inputs)
    return left.cogroup(right).applyInArrow(
        lambda asking, candidate_block: nearest_in_block(asking, candidate_block, k),
        "id bigint, neighbour bigint, distance double",
    )


def _keep_k_nearest(matches: DataFrame, k: int) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour)"
    return (
        with_columns(matches, {"place": rank_expr})
        .filter(f"place <= {k}")
        .drop("place")
    )
