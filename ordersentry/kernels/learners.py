"""Logistic regression and tree ensemble training on a sample that fits in one task's memory."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ordersentry.kernels.arrays import unbundle_archives, vector_entries
from ordersentry.kernels.models import DecisionPaths, LinearTerms, sigmoid

MAX_BINS = 32
_EXACT_CURVATURE_INPUTS = 384
_HISTOGRAM_BATCH_SIZE = 1 << 14


class Sample(NamedTuple):
    """Labels and a sparse feature matrix in COO format (row, feature index, value)."""

    labels: np.ndarray
    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, labels: pa.ChunkedArray, vectors: pa.ChunkedArray) -> "Sample":
        """Build a sample from labels and Spark ML vectors."""
        rows, indices, values, n_features = vector_entries(vectors.combine_chunks())
        entries = [
            array[values != 0] for array in (np.int32(rows), np.int32(indices), values)
        ]
        return cls(labels.to_numpy(), *entries, n_features)

    @classmethod
    def from_bytes(cls, stored: bytes) -> "Sample":
        """Deserialise a sample written by ``to_bytes``."""
        (arrays,) = unbundle_archives(stored)
        return cls(**arrays | {"width": int(arrays["width"])})

    def weights(self, problem_weight: float | None = None) -> np.ndarray:
        """Return row weights: ``problem_weight`` for positives, or balanced classes if None."""
        if problem_weight is None:
            return len(self.labels) / (2 * np.bincount(self.labels)[self.labels])
        return np.where(self.labels == 1, problem_weight, 1.0)


def fit_logistic(sample: Sample, max_iterations: int, tolerance: float) -> LinearTerms:
    """Fit a logistic model by Newton's method until no gradient component exceeds ``tolerance``.

    Steps are solved by conjugate gradients to support any number of features. The preconditioner
    uses the exact Hessian of the most frequent features; if that covers all features, one
    Hessian-vector product suffices.
    """
    n_rows = len(sample.labels)
    n_params = sample.width + 1
    rows = np.append(sample.rows, np.arange(n_rows))
    cols = np.append(sample.slots, np.full(n_rows, sample.width))
    values = np.append(sample.values, np.ones(n_rows))
    weights = sample.weights()
    # The intercept is effectively unregularised; a tiny penalty keeps one-class samples solvable.
    penalty = np.append(np.ones(sample.width), 1e-9)
    frequent = np.sort(
        np.argsort(-np.bincount(cols), kind="stable")[:_EXACT_CURVATURE_INPUTS]
    )
    dense = np.zeros((n_rows, len(frequent)))
    is_frequent = np.isin(cols, frequent)
    dense[rows[is_frequent], np.searchsorted(frequent, cols[is_frequent])] = values[
        is_frequent
    ]

    def matvec(vector: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * vector[cols], n_rows)

    def rmatvec(vector: np.ndarray) -> np.ndarray:
        return np.bincount(cols, values * vector[rows], n_params)

    def compute_loss(coefs: np.ndarray) -> float:
        margin = matvec(coefs)
        return (
            weights @ (np.logaddexp(0, margin) - sample.labels * margin)
            + penalty @ coefs**2 / 2
        )

    def solve_newton_step(residual: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        diagonal = np.bincount(cols, values**2 * curvature[rows], n_params) + penalty
        inv_hessian = np.linalg.inv(
            (dense.T * curvature) @ dense + np.diag(penalty[frequent])
        )
        step = np.zeros(n_params)
        direction = np.zeros(n_params)
        rho = 1.0
        cg_tolerance = 1e-3 * np.linalg.norm(residual)
        while np.linalg.norm(residual) > cg_tolerance:
            preconditioned = residual / diagonal
            preconditioned[frequent] = inv_hessian @ residual[frequent]
            direction = preconditioned + residual @ preconditioned / rho * direction
            rho = residual @ preconditioned
            hessian_product = (
                rmatvec(curvature * matvec(direction)) + penalty * direction
            )
            step_size = rho / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
        return step

    coefs = np.zeros(n_params)
    for _ in range(max_iterations):
        probability = sigmoid(matvec(coefs))
        neg_grad = rmatvec(weights * (sample.labels - probability)) - penalty * coefs
        if np.abs(neg_grad).max() <= tolerance:
            break
        step = solve_newton_step(neg_grad, weights * probability * (1 - probability))
        max_loss = compute_loss(coefs) * (1 + 1e-12)
        while compute_loss(coefs + step) > max_loss:
            step /= 2
        coefs += step
    return LinearTerms(coefs[:-1], coefs[-1], rmatvec(np.ones(n_rows))[:-1] / n_rows)


class TreeParams(NamedTuple):
    """Split constraints and leaf regularisation parameters."""

    max_depth: int | None
    min_leaf_rows: int = 1
    min_leaf_weight: float = 0.0
    l1_penalty: float = 0.0
    l2_penalty: float = 0.0


class TreeGrower:
    """Grows second-order regression trees level by level from histograms of binned features.

    Bins are numbered globally across features. Mutually exclusive features, such as the one-hot
    indicators of a column, are bundled into one column of ``lanes``, so the work per row does not
    grow with their number.
    """

    def __init__(self, sample: Sample):
        n_rows = len(sample.labels)
        order = np.argsort(sample.slots, kind="stable")
        self.slots, starts = np.unique(sample.slots[order], return_index=True)
        # Bin 0 is a placeholder for the unused entries of each bundle.
        bundles = [np.zeros(n_rows, np.int32)]
        upper_bounds = [[np.inf]]
        features = []
        n_bins = 1
        for entries in np.split(order, starts)[1:]:
            rows = sample.rows[entries]
            values = sample.values[entries]
            bounds = _bin_bounds(values, n_rows - len(rows))
            if bundles[-1][rows].any():
                bundles.append(np.zeros(n_rows, np.int32))
            bundles[-1][rows] = n_bins + np.searchsorted(bounds, values)
            zero_bin = n_bins + np.searchsorted(bounds, 0)
            features.append(
                (len(bundles) - 1, n_bins - 1, zero_bin, n_bins + len(bounds) - 1)
            )
            upper_bounds.append(bounds)
            n_bins += len(bounds)
        self.lanes = np.column_stack(bundles)
        self.upper = np.concatenate(upper_bounds)
        self.lane, self.before, self.zero, self.last = (
            np.array(features, int).reshape(-1, 4).T
        )
        self.input_of = np.append(
            -1, np.repeat(np.arange(len(features)), self.last - self.before)
        )
        self.cuts = np.flatnonzero(np.isfinite(self.upper))

    def grow(
        self,
        neg_grad: np.ndarray,
        hess: np.ndarray,
        limits: TreeParams,
        select_features,
    ) -> tuple[DecisionPaths, np.ndarray]:
        """Return a tree with leaf values ``sum(neg_grad) / sum(hess)``, and its output per row.

        Rows with zero ``hess`` are excluded from fitting. ``select_features(n)`` returns a feature
        mask for each of n nodes.
        """
        rows = np.arange(len(neg_grad))
        node = np.zeros(len(neg_grad), int)
        sums = np.array([[neg_grad.sum()], [hess.sum()], [np.count_nonzero(hess)]])
        hists = self._histograms(rows, node, 1, neg_grad, hess)
        output, levels = np.zeros(len(neg_grad)), []
        while len(rows):
            values = _soft_threshold(sums[0], limits) / (
                sums[1] + limits.l2_penalty + 1e-300
            )
            output[rows] = values[node]
            if len(levels) == limits.max_depth:
                levels.append((np.zeros(len(values), int), values, sums[1]))
                break
            split, left_sums = self._best_cuts(
                hists, sums, limits, select_features(len(values))
            )
            levels.append((split, values, sums[1]))

            is_split, active = split > 0, split[node] > 0
            rows, node = rows[active], node[active]
            node = 2 * (np.cumsum(is_split) - 1)[node] + self._goes_right(
                rows, split[node]
            )
            sums = np.stack([left_sums, sums - left_sums], axis=2)[:, is_split].reshape(
                3, -1
            )
            if len(levels) != limits.max_depth:
                hists = self._of_children(
                    hists[:, is_split], rows, node, sums, neg_grad, hess
                )
        return self._as_tree(levels), output

    def _histograms(self, rows, node, n_nodes: int, neg_grad, hess) -> np.ndarray:
        in_bag = hess[rows] > 0
        rows, n_bins = rows[in_bag], len(self.upper)
        offsets = n_bins * node[in_bag, None]
        n_bundles = self.lanes.shape[1]
        # Pack both values into a complex number to sum them in one pass per cache-sized chunk.
        packed = neg_grad[rows] + 1j * hess[rows]
        sums = np.zeros(n_nodes * n_bins, complex)
        counts = np.zeros(n_nodes * n_bins)
        step = max(_HISTOGRAM_BATCH_SIZE // n_bundles, 1)
        for chunk in (
            slice(start, start + step) for start in range(0, len(rows), step)
        ):
            indices = (self.lanes.take(rows[chunk], axis=0) + offsets[chunk]).ravel()
            np.add.at(sums, indices, np.repeat(packed[chunk], n_bundles))
            np.add.at(counts, indices, 1.0)
        return np.cumsum(
            np.reshape([sums.real, sums.imag, counts], (3, n_nodes, n_bins)), axis=2
        )

    def _of_children(self, parents, rows, node, sums, neg_grad, hess) -> np.ndarray:
        """Build each smaller child's histogram and derive its sibling's by subtraction."""
        n_pairs = parents.shape[1]
        smaller = 2 * np.arange(n_pairs) + (sums[2, 1::2] < sums[2, ::2])
        in_smaller = node == smaller[node >> 1]
        hists = self._histograms(
            rows[in_smaller], node[in_smaller] >> 1, n_pairs, neg_grad, hess
        )
        children = np.empty((3, 2 * n_pairs, len(self.upper)))
        children[:, smaller], children[:, smaller ^ 1] = hists, parents - hists
        return children

    def _best_cuts(self, cum_hists, sums, limits: TreeParams, feature_mask: np.ndarray):
        """Return the last left bin (0 for a leaf) and the left sums of each node's best split."""
        feature_mask = feature_mask & (sums[2] >= 2 * limits.min_leaf_rows)[:, None]
        node, split_idx = np.nonzero(feature_mask[:, self.input_of[self.cuts]])
        split = self.cuts[split_idx]
        feature = self.input_of[split]
        offset = node * len(self.upper)
        cum_hists = cum_hists.reshape(3, -1)
        # Histograms omit zero feature values, so sum the side that excludes the zero bin.
        zero_on_left = split >= self.zero[feature]
        end = np.where(zero_on_left, self.last[feature], self.before[feature])
        total = sums.take(node, axis=1)
        left = (
            cum_hists.take(offset + split, 1)
            - cum_hists.take(offset + end, 1)
            + zero_on_left * total
        )
        right = total - left
        minima = np.minimum(left[1:], right[1:])
        valid = (minima[0] >= max(limits.min_leaf_weight, 1e-6)) & (
            minima[1] >= limits.min_leaf_rows
        )
        gains = np.zeros((sums.shape[1], len(self.upper)))
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = (
                _structure_score(left, limits)
                + _structure_score(right, limits)
                - _structure_score(sums, limits)[node]
            )
        gains[node, split] = np.where(valid & (gain > 1e-7), gain, 0)
        best = gains.argmax(axis=1)
        left_sums = np.zeros_like(sums)
        left_sums[:, best > 0] = left[:, split == best[node]]
        return best, left_sums

    def _goes_right(self, rows: np.ndarray, split: np.ndarray) -> np.ndarray:
        feature = self.input_of[split]
        bins = self.lanes[rows, self.lane[feature]]
        return (
            np.where(self.input_of[bins] == feature, bins, self.zero[feature]) > split
        )

    def _as_tree(self, levels: list) -> DecisionPaths:
        for (split, values, cover), (_, child_values, child_cover) in reversed(
            list(zip(levels, levels[1:]))
        ):
            values[split > 0] = (child_values * child_cover).reshape(-1, 2).sum(
                axis=1
            ) / cover[split > 0]
        split, values, cover = map(np.concatenate, zip(*levels))
        right = np.where(split > 0, 2 * np.cumsum(split > 0), -1)
        feature = np.append(self.slots, -1)[self.input_of[split]]
        left = np.maximum(right - 1, -1)
        return DecisionPaths(
            np.array([0]), feature, self.upper[split], left, right, values, cover
        )


def _bin_bounds(values: np.ndarray, n_zeros: int) -> np.ndarray:
    """Return upper bounds of quantile bins, at midpoints between values; the last is infinite."""
    distinct, counts = np.unique(
        np.append(values, [0.0] * (n_zeros > 0)), return_counts=True
    )
    counts[distinct == 0] = n_zeros
    edge_idx = np.arange(len(distinct) - 1)
    if len(distinct) > MAX_BINS:
        bins = (np.cumsum(counts) - counts / 2) * MAX_BINS // counts.sum()
        edge_idx = np.flatnonzero(np.diff(bins))
    return np.append((distinct[edge_idx] + distinct[edge_idx + 1]) / 2, np.inf)


def _soft_threshold(neg_grad: np.ndarray, limits: TreeParams) -> np.ndarray:
    return neg_grad - np.clip(neg_grad, -limits.l1_penalty, limits.l1_penalty)


def _structure_score(sums: np.ndarray, limits: TreeParams) -> np.ndarray:
    return _soft_threshold(sums[0], limits) ** 2 / (sums[1] + limits.l2_penalty)


def fit_forest(
    sample: Sample, seeds: list, tree_count: int, limits: TreeParams
) -> DecisionPaths:
    """Fit one tree per seed on a bootstrap sample, scaling its output by ``1 / tree_count``."""
    grower = TreeGrower(sample)
    weights = sample.weights()
    n_rows = len(sample.labels)
    feature_mask = np.arange(len(grower.slots)) < np.sqrt(len(grower.slots))

    def fit_tree(rng: np.random.Generator) -> DecisionPaths:
        bag_weights = weights * np.bincount(
            rng.integers(n_rows, size=n_rows), minlength=n_rows
        )
        tree, _ = grower.grow(
            bag_weights * sample.labels,
            bag_weights,
            limits,
            lambda n_nodes: rng.permuted(np.tile(feature_mask, (n_nodes, 1)), axis=1),
        )
        return tree._replace(value=tree.value / tree_count)

    return DecisionPaths.joined(
        [fit_tree(np.random.default_rng(seed)) for seed in seeds]
    )


def fit_boosted(
    sample: Sample,
    seed: int,
    limits: TreeParams,
    tree_count: int,
    learning_rate: float,
    row_share: float,
    feature_share: float,
    problem_weight: float | None,
) -> DecisionPaths:
    """Fit trees by Newton boosting on the log loss (Friedman, Hastie and Tibshirani, 2000)."""
    grower = TreeGrower(sample)
    weights = sample.weights(problem_weight)
    rng = np.random.default_rng(seed)
    feature_mask = np.arange(len(grower.slots)) < feature_share * len(grower.slots)
    positive_rate = np.clip(weights @ sample.labels / weights.sum(), 1e-6, 1 - 1e-6)
    base_margin = np.log(positive_rate / (1 - positive_rate))
    margin = np.full(len(weights), base_margin)
    trees = []
    for _ in range(tree_count):
        bag_weights = weights * (rng.random(len(weights)) < row_share)
        proba = sigmoid(margin)
        neg_grad = sample.labels - proba
        hess = proba * (1 - proba) + 1e-12
        rng.shuffle(feature_mask)
        tree, output = grower.grow(
            bag_weights * neg_grad, bag_weights * hess, limits, lambda _: feature_mask
        )
        trees.append(
            tree._replace(
                value=learning_rate * tree.value + (0 if trees else base_margin)
            )
        )
        margin += learning_rate * output
    return DecisionPaths.joined(trees)
