"""Median imputation and robust scaling, using exact quantiles of the training set."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from ordersentry.functions.sql import with_columns, double_literal, quoted
from ordersentry.operators.quantiles import (
    OrderStatistics,
    interpolate_quantile,
    get_quantile_ranks,
)
from ordersentry.sources.workspace import Workspace

_QUARTILES = (0.25, 0.75)
_MIN_IQR = 1e-12


@dataclass(frozen=True)
class ScalerParams:
    """A feature's training median and interquartile range; both None without training values."""

    feature: str
    median: float | None
    spread: float | None

    @property
    def quotient(self) -> str:
        """SQL for ``(value - median) / spread``. Outliers are not clipped."""
        return f"(({quoted(self.feature)} - {double_literal(self.median)}) / {double_literal(self.spread)})"

    @property
    def expression(self) -> str:
        """SQL for the scaled value, with 0 for imputed nulls and rounding error near the median."""
        if self.median is None:
            return double_literal(None)
        return f"IF(abs({self.quotient}) > {double_literal(_MIN_IQR)}, {self.quotient}, 0D)"


def fit_scaler(
    train_df: DataFrame, features: Sequence[str], row_count: int | None = None
) -> list[ScalerParams]:
    """Compute each feature's median, and its interquartile range after median imputation.

    Imputed values form a contiguous run in the middle of the sorted column, so every rank after
    imputation either falls in that run or maps to a known rank in the original column. One search
    therefore finds both medians and quartiles. ``row_count`` is the size of ``train_df``, if known.
    """
    row_count = train_df.count() if row_count is None else row_count
    statistics = OrderStatistics(train_df, {name: quoted(name) for name in features})
    imputed_ranks = [
        rank for p in _QUARTILES for rank in get_quantile_ranks(row_count, p)
    ]

    def map_to_source_ranks(non_null_count: int) -> dict[int, int]:
        run_start = non_null_count // 2
        null_count = row_count - non_null_count
        return {
            rank: rank if rank < run_start else rank - null_count
            for rank in imputed_ranks
            if not run_start <= rank < run_start + null_count
        }

    values = statistics.at(
        {
            name: [
                *get_quantile_ranks(count, 0.5),
                *map_to_source_ranks(count).values(),
            ]
            for name, count in statistics.counts.items()
        }
    )

    def fit_feature(name: str, non_null_count: int) -> ScalerParams:
        if not non_null_count:
            return ScalerParams(name, None, None)
        median = interpolate_quantile(values[name], non_null_count, 0.5)
        imputed_values = dict.fromkeys(imputed_ranks, median)
        imputed_values |= {
            rank: values[name][source]
            for rank, source in map_to_source_ranks(non_null_count).items()
        }
        q1, q3 = (
            interpolate_quantile(imputed_values, row_count, p) for p in _QUARTILES
        )
        return ScalerParams(name, median, q3 - q1 or 1.0)

    return [fit_feature(name, count) for name, count in statistics.counts.items()]


def apply_scaler(df: DataFrame, scaler_params: Sequence[ScalerParams]) -> DataFrame:
    """Replace each feature with its imputed and scaled value."""
    return with_columns(
        df, {params.feature: params.expression for params in scaler_params}
    )


def save_scaler(workspace: Workspace, scaler_params: Sequence[ScalerParams]) -> None:
    """Save the scaler parameters so that new rows can be transformed without refitting."""
    workspace.write_document(
        "scales", {"scales": [asdict(params) for params in scaler_params]}
    )


def load_scaler(workspace: Workspace) -> list[ScalerParams]:
    """Load the scaler parameters written by ``save_scaler``."""
    return [ScalerParams(**params) for params in workspace.document("scales")["scales"]]
