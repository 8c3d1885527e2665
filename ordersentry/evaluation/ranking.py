"""ROC-AUC and average precision: how well scores rank problematic orders above normal ones.

Score tables have ``y_true`` (0 or 1), ``y_proba`` (from 0 to 1) and non-null grouping columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordersentry.functions.confusion import METRICS
from ordersentry.functions.numbers import ratio, ratio_or_zero
from ordersentry.functions.sql import aggregate, with_columns, double_literal
from ordersentry.operators.running import with_running_totals
from ordersentry.sources.storage import materialize

DEFAULT_THRESHOLD = 0.5

SCORE_BANDS = 4096
MAX_ERRORS = {"roc_auc": 0.001, "pr_auc": 0.005}

_CLASS_COUNTS = {"pos": "count_if(y_true = 1)", "neg": "count_if(y_true <> 1)"}
_CUMULATIVE_COUNTS = {"pos_above": "pos", "neg_above": "neg"}


def _precision(pos: str, neg: str) -> str:
    """Return the precision over all higher scores plus ``pos`` positives and ``neg`` negatives."""
    return ratio(f"pos_above + {pos}", f"pos_above + {pos} + neg_above + {neg}")


def _auc_expressions(precision: str) -> dict[str, str]:
    # Use doubles for pair counts, which would overflow a bigint at a few billion rows.
    return {
        "roc_auc": ratio(
            "sum(neg * (pos_above + pos / 2D))", "double(sum(pos)) * sum(neg)"
        ),
        "pr_auc": ratio_or_zero(f"sum(pos * {precision})", "sum(pos)"),
    }


def score_metrics(
    scores: DataFrame,
    keys: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    at_most: int | None = None,
) -> DataFrame:
    """Compute confusion counts and metrics at a threshold, and exact ROC-AUC and average precision.

    Rows are pre-aggregated by score, so ties add no overhead and their order does not matter.
    ``at_most`` is a known upper bound on the row count of ``scores``.
    """
    counts_df = aggregate(scores.groupBy(*keys, "y_proba"), _CLASS_COUNTS)
    cumulative_df = with_running_totals(
        counts_df, keys, ["-y_proba"], _CUMULATIVE_COUNTS, at_most=at_most
    )
    predicted_positive = f"y_proba >= {double_literal(threshold)}"
    count_exprs = {
        "tp": f"sum(IF({predicted_positive}, pos, 0))",
        "fp": f"sum(IF({predicted_positive}, neg, 0))",
        "fn": f"sum(IF({predicted_positive}, 0, pos))",
        "tn": f"sum(IF({predicted_positive}, 0, neg))",
    }
    auc_exprs = _auc_expressions(_precision("pos", "neg"))
    totals_df = aggregate(cumulative_df.groupBy(*keys), count_exprs | auc_exprs)
    return with_columns(totals_df, METRICS).select(
        *keys, *count_exprs, *METRICS, *auc_exprs
    )


def estimate_ranking_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ROC-AUC and average precision within ``MAX_ERRORS`` without sorting the scores.

    One scan builds a histogram of both classes over equal-width score bands. Only the order
    within a band is unknown, so its best and worst cases bound the error. If scores are clustered
    so tightly that the bound exceeds the tolerance, another scan splits the overly coarse bands.
    """
    banded_df = with_columns(scores, {"band": f"floor(y_proba * {SCORE_BANDS})"})
    bounds = {"low": "min(y_proba)", "high": "max(y_proba)"}
    sub_band = f"xxhash64(band, floor((y_proba - low) / (high - low) * {SCORE_BANDS}))"
    while True:
        histogram_df = aggregate(
            banded_df.groupBy(*keys, "band"), _CLASS_COUNTS | bounds
        )
        bands = materialize(_with_error_bounds(histogram_df, keys))
        coarse_bands = bands.filter("too_coarse").select(*keys, "band", *bounds)
        if coarse_bands.isEmpty():
            class_totals = {"positives": "sum(pos)", "negatives": "sum(neg)"}
            return aggregate(
                bands.groupBy(*keys),
                class_totals | _auc_expressions("(best + worst) / 2"),
            )
        joined_df = banded_df.join(coarse_bands, [*keys, "band"], "left")
        banded_df = with_columns(
            joined_df, {"band": f"IF(low IS NULL, band, {sub_band})"}
        ).drop(*bounds)


def _with_error_bounds(bands: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``best`` and ``worst`` precision for each band's positives, and a ``too_coarse`` flag."""
    window = f"PARTITION BY {', '.join(keys)}"
    cumulative_counts = {
        name: f"sum({n}) OVER ({window} ORDER BY low DESC) - {n}"
        for name, n in _CUMULATIVE_COUNTS.items()
    }
    tied_precision = _precision("pos", "neg")
    precision_bounds = {
        "best": f"IF(low = high, {tied_precision}, {_precision('pos', '0')})",
        "worst": f"IF(low = high, {tied_precision}, {_precision('1', 'neg')})",
    }
    pos_fraction, neg_fraction = (
        ratio_or_zero(n, f"sum({n}) OVER ({window})") for n in _CLASS_COUNTS
    )
    error_bounds = {
        "roc_auc_error": f"IF(low = high, 0D, {pos_fraction} * {neg_fraction} / 2)",
        "pr_auc_error": f"IF(pos = 0, 0D, {pos_fraction} * (best - worst) / 2)",
    }
    # If the total error exceeds the tolerance, at least one band exceeds tolerance / band count.
    exceeds_tolerance = " OR ".join(
        f"(sum({name}_error) OVER ({window}) > {double_literal(tolerance)} "
        f"AND {name}_error >= {double_literal(tolerance)} / count(*) OVER ({window}))"
        for name, tolerance in MAX_ERRORS.items()
    )
    for exprs in (
        cumulative_counts,
        precision_bounds,
        error_bounds,
        {"too_coarse": exceeds_tolerance},
    ):
        bands = with_columns(bands, exprs)
    return bands
