"""Exact quantiles of many columns at once, without sorting or shuffling their values.

Spark's ``percentile`` collects all distinct values of a column in one task. Here the first pass
builds a histogram with narrow logarithmic bins to locate the bin of each requested rank.
Later passes split only those bins, until each rank is the minimum or maximum of its bin.
Every pass is a scan with a small aggregation. Two passes handle about half a million rows,
three a billion, and four a trillion; duplicate values only shorten the search.
"""

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersentry.functions.sql import aggregate, posexplode_cells, double_literal
from ordersentry.sources.storage import create_local_dataframe

BINS_PER_DOUBLING = 128
SPLIT_INTO = 2048


@dataclass(frozen=True)
class _Bin:
    """A bin of ``size`` values from ``low`` to ``high``, whose minimum has rank ``start``."""

    series: int
    start: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int, tolerance: float) -> float | None:
        """Return the value at ``rank``, within ``tolerance`` ranks, or None if a split is needed."""
        if self.low == self.high or rank - self.start <= tolerance:
            return self.low
        return self.high if self.start + self.size - 1 - rank <= tolerance else None


@dataclass(frozen=True)
class _Histogram:
    """The non-empty bins of a range of values, in ascending order."""

    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def bin_at(self, series: int, first_rank: int, rank: int) -> _Bin:
        """Return the bin containing ``rank``, given the rank of this histogram's minimum."""
        end_ranks = first_rank + np.cumsum(self.sizes)
        index = np.searchsorted(end_ranks, rank, side="right")
        size = int(self.sizes[index])
        return _Bin(
            series,
            int(end_ranks[index]) - size,
            size,
            float(self.lows[index]),
            float(self.highs[index]),
        )


def _histograms(
    values: DataFrame, group_key: str, *bin_keys: str
) -> dict[int, _Histogram]:
    """Build one histogram per ``group_key`` value; the bin count is independent of the row count."""
    bins = aggregate(
        values.groupBy(group_key, *map(F.expr, bin_keys)),
        {"size": "count(*)", "low": "min(value)", "high": "max(value)"},
    )
    table = bins.select(group_key, "size", "low", "high").toArrow().sort_by("low")
    groups, sizes, lows, highs = (column.to_numpy() for column in table.columns)
    return {
        int(group): _Histogram(
            sizes[groups == group], lows[groups == group], highs[groups == group]
        )
        for group in np.unique(groups)
    }


class OrderStatistics:
    """Finds the k-th smallest non-null values of several numeric expressions over one DataFrame.

    The DataFrame is scanned several times, so it should be materialized or cheap to compute.
    ``counts`` holds the number of non-null values of each series.
    """

    def __init__(self, df: DataFrame, series: Mapping[Hashable, str]):
        self._df = df
        self._names = list(series)
        self._expressions = list(series.values())
        # Spark's log2 is equivalent, but recomputes ln(2) for every value.
        log_bin = f"floor(ln(abs(value)) / {double_literal(math.log(2))} * {BINS_PER_DOUBLING})"
        values = self._values(range(len(series)))
        self._coarse = _histograms(values, "series", "signum(value)", log_bin)
        self.counts = dict.fromkeys(self._names, 0)
        for index, histogram in self._coarse.items():
            self.counts[self._names[index]] = int(histogram.sizes.sum())

    def at(
        self, ranks: Mapping[Hashable, Iterable[int]], rank_error: float = 0.0
    ) -> dict[Hashable, dict[int, float]]:
        """Return the values at the given zero-based ranks of each series.

        ``rank_error`` is the allowed rank deviation as a fraction of the series size.
        A nonzero value can skip the final passes.
        """
        results = {name: {} for name in ranks}
        pending = []
        for name, target_ranks in ranks.items():
            index = self._names.index(name)
            pending += [
                (rank, self._coarse[index].bin_at(index, 0, rank))
                for rank in set(target_ranks)
            ]
        while True:
            unresolved = []
            for rank, rank_bin in pending:
                name = self._names[rank_bin.series]
                results[name][rank] = rank_bin.value_at(
                    rank, rank_error * self.counts[name]
                )
                if results[name][rank] is None:
                    unresolved.append((rank, rank_bin))
            if not unresolved:
                return results
            refined = self._split(
                list(dict.fromkeys(rank_bin for _, rank_bin in unresolved))
            )
            pending = [
                (r, refined[b].bin_at(b.series, b.start, r)) for r, b in unresolved
            ]

    def quantiles(
        self, probabilities: Mapping[Hashable, Sequence[float]], rank_error: float = 0.0
    ) -> dict[Hashable, list[float | None]]:
        """Return linearly interpolated quantiles per series; those of an empty series are None."""
        ranks = {
            name: [
                rank
                for p in series_probs
                for rank in get_quantile_ranks(self.counts[name], p)
            ]
            for name, series_probs in probabilities.items()
        }
        values = self.at(ranks, rank_error)
        return {
            name: [
                interpolate_quantile(values[name], self.counts[name], p)
                for p in series_probs
            ]
            for name, series_probs in probabilities.items()
        }

    def _values(self, series_indices: Iterable[int]) -> DataFrame:
        """Unpivot the selected series, reindexed in the given order. No other column is read."""
        expressions = (self._expressions[index] for index in series_indices)
        unpivoted_df = self._df.selectExpr(
            posexplode_cells(expressions, "double", index="series")
        )
        return unpivoted_df.filter("value IS NOT NULL AND NOT isnan(value)")

    def _split(self, bins: list[_Bin]) -> dict[_Bin, _Histogram]:
        series_indices = sorted({parent_bin.series for parent_bin in bins})
        # At most one row per requested rank, regardless of the input size.
        bounds = create_local_dataframe(
            self._df.sparkSession,
            [
                (i, series_indices.index(b.series), b.size, b.low, b.high)
                for i, b in enumerate(bins)
            ],
            "parent int, series int, parent_size bigint, parent_low double, parent_high double",
        )
        candidates = self._values(series_indices).join(F.broadcast(bounds), "series")
        in_range_df = candidates.filter("value >= parent_low AND value <= parent_high")
        sub_bin = (
            f"floor((value - parent_low) / (parent_high - parent_low) * {SPLIT_INTO})"
        )
        refined = _histograms(
            in_range_df, "parent", f"IF(parent_size <= {SPLIT_INTO}, value, {sub_bin})"
        )
        return {parent_bin: refined[index] for index, parent_bin in enumerate(bins)}


def _quantile_position(count: int, probability: float) -> Fraction:
    # Use exact arithmetic: floating-point error could shift a quantile off an integer rank.
    return Fraction(str(probability)) * (count - 1)


def get_quantile_ranks(count: int, probability: float) -> tuple[int, ...]:
    """Return the zero-based ranks that bracket a quantile of ``count`` values."""
    position = _quantile_position(count, probability)
    return (math.floor(position), math.ceil(position)) if count else ()


def interpolate_quantile(
    values: Mapping[int, float], count: int, probability: float
) -> float | None:
    """Linearly interpolate a quantile from the values at the ranks from ``get_quantile_ranks``."""
    if not count:
        return None
    lower, upper = (values[rank] for rank in get_quantile_ranks(count, probability))
    return lower + (upper - lower) * float(_quantile_position(count, probability) % 1)
