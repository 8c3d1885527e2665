"""Stratified splits, folds and samples with exact quotas, without shuffling the rows.

Each row's id is hashed with the seed. Splitting a class into parts of exact sizes then only
requires the hash values at the split boundaries. A row's part is an expression of its own id
and class, so it does not depend on row order, partitioning or task retries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from ordersentry.functions.sql import double_literal, flag, literal, lookup
from ordersentry.operators.quantiles import OrderStatistics

CLASSES = (0, 1)
MAJORITY_PER_MINORITY = 2
DRAW_BITS = 53
_MAX_ATTEMPTS = 5

ClassCounts = Mapping[int, int]


@dataclass(frozen=True)
class StratifiedSplit:
    """A SQL expression for each row's zero-based ``part``, and the part ``sizes`` per class."""

    part: str
    sizes: Mapping[int, Sequence[int]]

    def counts(self, *parts: int) -> dict[int, int]:
        """Return the row count per class, summed over the given parts."""
        return {
            label: sum(sizes[part] for part in parts)
            for label, sizes in self.sizes.items()
        }


def count_classes(df: DataFrame, label: str) -> dict[int, int]:
    """Count the rows in each binary class."""
    return dict(
        zip(
            CLASSES,
            df.selectExpr(*(f"count_if({label} = {c})" for c in CLASSES)).first(),
        )
    )


def split_stratified(
    df: DataFrame,
    key: str,
    label: str,
    quota_fn: Callable[[ClassCounts], Mapping[int, Sequence[int]]],
    seed: int,
    salt: str,
) -> StratifiedSplit:
    """Randomly split the rows of each binary class into parts of exactly the given sizes.

    ``quota_fn`` maps the class counts to each class's part sizes. ``key`` must be unique.
    Splits with different ``salt`` values are independent of each other.
    """
    for attempt in range(_MAX_ATTEMPTS):
        full_hash = f"xxhash64({literal(f'{salt}/{seed}/{attempt}')}, {key})"
        row_hash = f"shiftrightunsigned({full_hash}, {64 - DRAW_BITS})"
        stats = OrderStatistics(
            df, {c: f"IF({label} = {c}, {row_hash}, NULL)" for c in CLASSES}
        )
        sizes = quota_fn(stats.counts)
        start_ranks = {c: list(accumulate(sizes[c]))[:-1] for c in CLASSES}
        inner_ranks = {
            c: [s for s in start_ranks[c] if 0 < s < stats.counts[c]] for c in CLASSES
        }
        hashes = stats.at(
            {c: [rank for s in inner_ranks[c] for rank in (s - 1, s)] for c in CLASSES}
        )

        # A hash collision across a boundary would violate a quota, so rehash all rows and retry.
        if all(
            hashes[c][s - 1] < hashes[c][s] for c in CLASSES for s in inner_ranks[c]
        ):
            part_exprs = {}
            for c in CLASSES:
                thresholds = {**hashes[c], stats.counts[c]: 1 << DRAW_BITS, 0: 0}
                indicators = [
                    flag(f"{row_hash} >= {int(thresholds[s])}L") for s in start_ranks[c]
                ]
                part_exprs[c] = " + ".join(indicators)
            return StratifiedSplit(f"({lookup(label, part_exprs)})", sizes)
    raise ValueError(f"Rows cannot be dealt exactly unless {key} is unique")


def compute_holdout_quotas(
    counts: ClassCounts, fraction: float
) -> dict[int, list[int]]:
    """Return holdout and remaining row counts per class, rounded to the nearest row."""
    holdout = {
        c: math.floor(n * Fraction(str(fraction)) + Fraction(1, 2))
        for c, n in counts.items()
    }
    return {c: [holdout[c], n - holdout[c]] for c, n in counts.items()}


def compute_fold_quotas(counts: ClassCounts, num_folds: int) -> dict[int, list[int]]:
    """Return fold sizes per class that differ by at most one, within each class and in total."""
    sizes, offset = {}, 0
    for c, n in counts.items():
        sizes[c] = [
            n // num_folds + ((fold - offset) % num_folds < n % num_folds)
            for fold in range(num_folds)
        ]
        offset += n
    return sizes


def undersampling_quotas(counts: ClassCounts) -> dict[int, list[int]]:
    """Return retained and dropped row counts per class.

    Each class is capped at twice the minority class size. If one class is empty, no rows are dropped.
    """
    limit = MAJORITY_PER_MINORITY * min(counts.values()) or max(counts.values())
    return {c: [min(n, limit), n - min(n, limit)] for c, n in counts.items()}


def compute_sample_quotas(counts: ClassCounts, limit: int) -> dict[int, int]:
    """Allocate up to ``limit`` sample rows proportionally by class, keeping each class represented."""
    minority, majority = sorted(CLASSES, key=counts.get)
    sample_size = min(limit, sum(counts.values()))
    minority_size = min(
        counts[minority],
        max(1, counts[minority] * sample_size // max(sum(counts.values()), 1)),
    )
    return {minority: minority_size, majority: sample_size - minority_size}


def balanced_weight_expr(label: str, counts: ClassCounts) -> str:
    """Build the balanced class weight expression: total rows / (2 x rows in the class)."""
    total_rows = sum(counts.values())
    return lookup(
        label,
        {
            c: double_literal(total_rows / (2 * n) if n else None)
            for c, n in counts.items()
        },
    )
