"""Fitted classifiers stored as NumPy arrays for batch scoring."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ordersentry.kernels.arrays import unbundle_archives

# Sized so that a batch's working arrays and tree nodes fit in the CPU cache.
_PATHS_PER_BATCH = 1 << 14
_LEVELS_PER_PASS = 8
_NODES_PER_BATCH = 512


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


class LinearTerms(NamedTuple):
    """A linear model and the feature means of its training data."""

    coefficients: np.ndarray
    intercept: np.ndarray
    means: np.ndarray

    @property
    def expected_output(self) -> float:
        return float(self.output(self.means[None])[0])

    def output(self, rows: np.ndarray) -> np.ndarray:
        # A matrix product would round identical rows differently depending on their position.
        return (rows * self.coefficients).sum(axis=1) + self.intercept

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return each feature's contribution: its coefficient times its deviation from the mean."""
        return (rows - self.means) * self.coefficients


class DecisionPaths(NamedTuple):
    """A tree ensemble as flat node arrays. Its output is the sum of the leaf values reached.

    Leaves have a negative ``left``. ``value`` is a node's expected output and ``cover`` is its
    training weight.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def joined(cls, parts: list["DecisionPaths"]) -> "DecisionPaths":
        """Concatenate the trees of all parts into one ensemble."""
        shifted, offset = [], 0
        for part in parts:
            left, right = (
                child + offset * (child >= 0) for child in (part.left, part.right)
            )
            shifted.append(
                part._replace(roots=part.roots + offset, left=left, right=right)
            )
            offset += len(left)
        return cls(*map(np.concatenate, zip(*shifted)))

    @property
    def expected_output(self) -> float:
        return float(self.value[self.roots].sum())

    def output(self, rows: np.ndarray) -> np.ndarray:
        return TreeTraversalScorer(self).output(rows)

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        return TreeTraversalScorer(self).contributions(rows)


class TreeTraversalScorer:
    """A reusable ensemble scorer that traverses a few trees at a time for each batch of rows.

    Leaves point to themselves, so traversal can descend several levels without checking for a leaf.
    """

    def __init__(self, trees: DecisionPaths):
        self.roots = trees.roots
        self.threshold = trees.threshold
        self.value = trees.value
        self.splits = trees.left >= 0
        self.feature = np.where(self.splits, trees.feature, 0)
        self.children = np.column_stack([trees.right, trees.left])
        self.children[~self.splits] = np.flatnonzero(~self.splits)[:, None]
        self.levels, node = 0, self.roots
        while self.levels < _LEVELS_PER_PASS and len(node := node[self.splits[node]]):
            self.levels, node = self.levels + 1, self.children[node].ravel()

    def output(self, rows: np.ndarray) -> np.ndarray:
        flat_rows = rows.ravel()
        values = np.empty((len(rows), len(self.roots)))
        for tree_slice, node, row_offsets in self._starts(rows):
            leaves = node = self._descend(flat_rows, row_offsets, node)
            path = np.arange(len(node))
            while len(active := np.flatnonzero(self.splits.take(node))):
                path = path.take(active)
                row_offsets = row_offsets.take(active)
                leaves[path] = node = self._descend(
                    flat_rows, row_offsets, node.take(active)
                )
            values[:, tree_slice] = self.value.take(leaves).reshape(-1, len(rows)).T
        return values.sum(axis=1)

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Attribute each change in expected output along a row's paths to the split feature."""
        flat_rows = rows.ravel()
        contribs = np.zeros(rows.size)
        for _, node, row_offsets in self._starts(rows):
            while len(active := np.flatnonzero(self.splits.take(node))):
                node = node.take(active)
                row_offsets = row_offsets.take(active)
                flat_idx, child = self._step(flat_rows, row_offsets, node)
                np.add.at(
                    contribs, flat_idx, self.value.take(child) - self.value.take(node)
                )
                node = child
        return contribs.reshape(rows.shape)

    def _starts(self, rows: np.ndarray):
        """Yield each tree batch's slice, with the root and row offset of every (tree, row) pair."""
        n_trees = max(_PATHS_PER_BATCH // len(rows), 1)
        row_offsets = np.arange(len(rows)) * len(rows.T)
        for start in range(0, len(self.roots), n_trees):
            roots = self.roots[tree_slice := slice(start, start + n_trees)]
            yield tree_slice, np.repeat(roots, len(rows)), np.tile(
                row_offsets, len(roots)
            )

    def _descend(
        self, flat_rows: np.ndarray, row_offsets: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        for _ in range(self.levels):
            _, node = self._step(flat_rows, row_offsets, node)
        return node

    def _step(self, flat_rows: np.ndarray, row_offsets: np.ndarray, node: np.ndarray):
        """Return the flat index that each path reads and the child node it moves to.

        Indices are always in bounds; ``mode="wrap"`` is used only because it is fastest.
        """
        flat_idx = self.feature.take(node, mode="wrap")
        flat_idx += row_offsets
        child_idx = node + node
        child_idx += flat_rows.take(flat_idx, mode="wrap") <= self.threshold.take(
            node, mode="wrap"
        )
        return flat_idx, self.children.take(child_idx, mode="wrap")


class SmallTreeScorer:
    """An ensemble scorer for trees of at most 256 nodes, whose leaf IDs fit in one byte.

    Each distinct split is evaluated once for all rows. Leaf IDs then propagate bottom-up, with each
    node taking the ID from its selected child. Byte arithmetic is far cheaper than tree traversal.
    """

    def __init__(self, trees: DecisionPaths):
        self.trees, is_split = trees, trees.left >= 0
        splits = np.column_stack([trees.feature[is_split], trees.threshold[is_split]])
        splits, split_ids = np.unique(splits, axis=0, return_inverse=True)
        self.features, self.starts = np.unique(
            splits[:, 0].astype(int), return_index=True
        )
        self.thresholds = splits[:, 1:]
        self.test = np.zeros(len(is_split), int)
        self.test[is_split] = split_ids.ravel()
        n_trees = max(_NODES_PER_BATCH * len(trees.roots) // len(is_split), 1)
        self.runs = [
            self._run(slice(i, i + n_trees))
            for i in range(0, len(trees.roots), n_trees)
        ]

    @staticmethod
    def suits(trees: DecisionPaths) -> bool:
        """Return whether every tree has at most 256 nodes, stored contiguously from its root."""
        sizes = np.diff(trees.roots, append=len(trees.left))
        if trees.roots[0] != 0 or sizes.min() < 1 or sizes.max() > 256:
            return False
        roots = np.repeat(trees.roots, sizes)
        is_split = trees.left >= 0
        return all(
            (roots[child] == roots)[is_split].all()
            for child in (trees.left, trees.right)
        )

    def _run(self, tree_slice: slice) -> tuple:
        """Return a tree batch's slice, uint8 node IDs, and per-level nodes, splits and children."""
        trees, levels = self.trees, []
        node = roots = trees.roots[tree_slice]
        sizes = np.diff(trees.roots, append=len(trees.left))[tree_slice]
        while len(node := node[trees.left[node] >= 0]):
            left, right = trees.left[node], trees.right[node]
            levels.insert(
                0, (node - roots[0], self.test[node], left - roots[0], right - roots[0])
            )
            node = np.append(left, right)
        node_ids = np.arange(sizes.sum()) - np.repeat(roots - roots[0], sizes)
        return tree_slice, node_ids.astype(np.uint8)[:, None], levels

    def output(self, rows: np.ndarray) -> np.ndarray:
        goes_left = np.empty((len(self.thresholds), len(rows)), bool)
        for feature, span in zip(
            self.features, map(slice, self.starts, [*self.starts[1:], None])
        ):
            np.less_equal(
                rows[:, feature].copy(), self.thresholds[span], out=goes_left[span]
            )
        values = np.empty((len(rows), len(self.trees.roots)))
        for tree_slice, node_ids, levels in self.runs:
            leaf = np.empty((len(node_ids), len(rows)), np.uint8)
            leaf[:] = node_ids
            for node, split, left, right in levels:
                right_leaf = leaf[right]
                leaf[node] = right_leaf + (leaf[left] - right_leaf) * goes_left[
                    split
                ].view(np.uint8)
            roots = self.trees.roots[tree_slice]
            values[:, tree_slice] = self.trees.value.take(
                leaf[roots - roots[0]] + roots[:, None]
            ).T
        return values.sum(axis=1)


def build_scorer(
    model: LinearTerms | DecisionPaths,
) -> LinearTerms | SmallTreeScorer | TreeTraversalScorer:
    """Return the fastest scorer for applying the model to many batches."""
    if isinstance(model, LinearTerms):
        return model
    return (
        SmallTreeScorer(model)
        if SmallTreeScorer.suits(model)
        else TreeTraversalScorer(model)
    )


def load_model_parts(payload: bytes) -> Iterator[LinearTerms | DecisionPaths]:
    """Yield the additive parts of a serialised model. Only a forest has more than one."""
    for arrays in unbundle_archives(payload):
        yield (DecisionPaths if "roots" in arrays else LinearTerms)(**arrays)


def load_model_terms(payload: bytes) -> LinearTerms | DecisionPaths:
    """Deserialise a model and merge its parts."""
    first, *rest = load_model_parts(payload)
    return DecisionPaths.joined([first, *rest]) if rest else first
