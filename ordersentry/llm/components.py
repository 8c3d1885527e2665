"""Connected components of an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersentry.llm.frames import skew_join_groups, stored

LINKS_AT_ONCE = 1 << 20
LINK_SCHEMA = "node long, parent long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its component's root (the smallest node) as ``parent``.

    ``edges`` has the same two columns and is undirected. Each iteration contracts the edges within
    a partition into stars and then points each node at its grandparent, until the whole graph
    consists of stars. Iterations are materialised, so losing an executor does not recompute them.
    """
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        forest = stored(partitioned.mapInArrow(_contract, LINK_SCHEMA))
        endpoints = forest.selectExpr(
            "stack(2, node, parent, parent, CAST(NULL AS long)) AS (parent, grandparent)"
        )
        internal_nodes = stored(
            endpoints.groupBy("parent")
            .agg(
                F.min("grandparent").alias("grandparent"), F.count("*").alias("degree")
            )
            .filter("degree > 1")
        )
        if internal_nodes.filter("grandparent IS NOT NULL").isEmpty():
            return forest
        with_grandparents = skew_join_groups(
            forest, internal_nodes, "parent", "degree", "node", "left"
        )
        edges = with_grandparents.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        if sum(chunk.shape[1] for chunk in buffer) >= LINKS_AT_ONCE:
            # The last node may have more edges, so keep it buffered unless it is the only node.
            edges = np.hstack(buffer)
            split_index = np.searchsorted(edges[0], edges[0, -1]) or edges.shape[1]
            yield _to_star_edges(edges[:, :split_index])
            buffer = [edges[:, split_index:]]
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    left, right = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
    is_child = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots][is_child]})
