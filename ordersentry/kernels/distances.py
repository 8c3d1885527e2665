"""Euclidean distance kernels for nearest-neighbour search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ordersentry.kernels.arrays import split_batches, to_list_array, to_matrix

_CHUNK_ROWS = 256
_ASSIGNMENT_BATCH_ROWS = 2048
_PROBES_PER_BATCH = 1 << 22


class Cells(NamedTuple):
    """A two-level Voronoi partition: points map to the nearest region, then its nearest cell.

    Attributes:
        regions: The centre of each region.
        centres: The centre of each cell, grouped by region.
        starts: The offset of each region's first cell, followed by the total cell count.
    """

    regions: np.ndarray
    centres: np.ndarray
    starts: np.ndarray

    @classmethod
    def around(cls, regions: np.ndarray, centres: np.ndarray) -> "Cells":
        """Group cell centres by nearest region. An empty region becomes a single cell."""
        centres = np.unique(centres, axis=0)
        region_ids = _nearest_centre(centres, regions)
        empty = np.setdiff1d(np.arange(len(regions)), region_ids)
        centres = np.vstack([centres, regions[empty]])
        region_ids = np.append(region_ids, empty)
        order = np.argsort(region_ids, kind="stable")
        starts = np.searchsorted(region_ids[order], np.arange(len(regions) + 1))
        return cls(regions, centres[order], starts)

    def within(self, region: int) -> np.ndarray:
        """Return the centres of a region's cells."""
        return self.centres[self.starts[region] : self.starts[region + 1]]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between the rows of ``left`` and ``right``."""
    sq_dists = left @ (-2 * right.T)
    sq_dists += np.einsum("ij,ij->i", left, left)[:, None]
    sq_dists += np.einsum("ij,ij->i", right, right)
    return np.maximum(sq_dists, 0, out=sq_dists)


def _nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, len(vectors) // _CHUNK_ROWS + 1)
    return np.concatenate(
        [squared_distances(chunk, centres).argmin(axis=1) for chunk in chunks]
    )


def _boundary_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each vector's distances to the bisectors between its nearest centre and the others."""
    sq_dists = squared_distances(vectors, centres)
    denominator = 2 * np.sqrt(
        squared_distances(centres[sq_dists.argmin(axis=1)], centres)
    )
    excess = sq_dists - sq_dists.min(axis=1, keepdims=True)
    return np.divide(
        excess, denominator, out=np.zeros_like(excess), where=denominator > 0
    )


def assign_cells(batches: Iterator[pa.RecordBatch], cells: Cells):
    """Append a ``cell`` column with the ID of the cell containing each ``vector``."""
    for batch in split_batches(batches, _ASSIGNMENT_BATCH_ROWS):
        vectors = to_matrix(batch["vector"])
        region_ids = _nearest_centre(vectors, cells.regions)
        cell_ids = cells.starts[region_ids]
        for region in np.unique(region_ids):
            in_region = region_ids == region
            cell_ids[in_region] += _nearest_centre(
                vectors[in_region], cells.within(region)
            )
        yield batch.append_column("cell", pa.array(cell_ids, pa.int64()))


def with_candidate_cells(batches: Iterator[pa.RecordBatch], cells: Cells, reach: float):
    """Append the other ``cells`` that may contain a point within ``reach`` times ``radius``.

    The distances to a cell's boundary and to its region's boundary are both lower bounds on the
    distance to its points, so distant regions are pruned without checking their cells. The
    ``reaches`` column holds the larger of the two bounds, in multiples of ``radius``.
    """
    for batch in split_batches(
        batches, min(_ASSIGNMENT_BATCH_ROWS, _PROBES_PER_BATCH // len(cells.centres))
    ):
        vectors = to_matrix(batch["vector"])
        assigned_cells = batch["cell"].to_numpy()
        radius = batch["radius"].to_numpy()[:, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            region_dists = _boundary_distances(vectors, cells.regions) / radius
        probes = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for region in np.flatnonzero((region_dists <= reach).any(axis=0)):
            nearby = np.flatnonzero(region_dists[:, region] <= reach)
            cell_dists = (
                _boundary_distances(vectors[nearby], cells.within(region))
                / radius[nearby]
            )
            cell_dists = np.maximum(cell_dists, region_dists[nearby, region, None])
            row, cell = np.nonzero(cell_dists <= reach)
            probes.append(
                (nearby[row], cells.starts[region] + cell, cell_dists[row, cell])
            )
        rows, candidate_cells, lower_bounds = map(np.concatenate, zip(*probes))
        order = np.argsort(rows, kind="stable")
        order = order[candidate_cells[order] != assigned_cells[rows[order]]]
        counts = np.bincount(rows[order], minlength=len(assigned_cells))
        batch = batch.append_column(
            "cells", to_list_array(candidate_cells[order], counts)
        )
        yield batch.append_column("reaches", to_list_array(lower_bounds[order], counts))


def nearest_in_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return ``id``, ``neighbour`` and ``distance`` for each query's ``k`` nearest candidates."""
    schema = pa.schema(
        {"id": pa.int64(), "neighbour": pa.int64(), "distance": pa.float64()}
    )
    if not candidates.num_rows:
        return schema.empty_table()
    candidates = candidates.sort_by("id")
    ids = candidates["id"].to_numpy()
    points = to_matrix(candidates["vector"])
    k = min(k, len(ids))
    results = []
    for batch in split_batches(queries.to_batches(), _CHUNK_ROWS):
        vectors = to_matrix(batch["vector"])
        nearest = np.argpartition(squared_distances(vectors, points), k - 1)[:, :k]
        distances = np.linalg.norm(points[nearest] - vectors[:, None], axis=2)
        columns = [np.repeat(batch["id"].to_numpy(), k), ids[nearest], distances]
        results.append(
            pa.record_batch([column.ravel() for column in columns], schema=schema)
        )
    return pa.Table.from_batches(results, schema)
