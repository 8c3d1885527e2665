"""Decision threshold sweep from 0.10 to 0.90, and threshold selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordersentry.functions.confusion import COUNTS, METRICS
from ordersentry.functions.sql import (
    aggregate,
    explode_rows,
    with_columns,
    double_literal,
    literal,
    alias_expressions,
)

LOWEST_PERCENT, HIGHEST_PERCENT = 10, 90
MIN_RECALL = 0.70

# The expression each objective maximises; thresholds where it is null are not eligible.
OBJECTIVES = {
    "f2": "f2",
    "f1_at_recall": f"IF(recall >= {double_literal(MIN_RECALL)}, f1, NULL)",
}


def threshold_sweep(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts and metrics per group and ``threshold_percent``.

    Each score is bucketed once, by the highest threshold it meets. The 81 results are sums over
    this small histogram, so the cost does not depend on the number of thresholds.
    """
    rounded = "int(y_proba * 100 + 0.5D)"
    bucketed_df = with_columns(
        scores, {"reached": f"{rounded} - IF(y_proba >= {rounded} / 100D, 0, 1)"}
    )
    counts_df = aggregate(
        bucketed_df.groupBy(*keys, "reached", "y_true"), {"n": "count(*)"}
    )
    collect_exprs = {"tallies": "collect_list(struct(reached, y_true, n))"}
    histogram_df = aggregate(counts_df.groupBy(*keys), collect_exprs)

    def build_count_expr(label_op: str, threshold_op: str) -> str:
        condition = (
            f"t.y_true {label_op} 1 AND t.reached {threshold_op} threshold_percent"
        )
        return f"aggregate(tallies, 0L, (sum, t) -> sum + IF({condition}, t.n, 0))"

    count_exprs = {
        "tp": build_count_expr("=", ">="),
        "fp": build_count_expr("<>", ">="),
        "fn": build_count_expr("=", "<"),
        "tn": build_count_expr("<>", "<"),
    }
    thresholds = (
        f"explode(sequence({LOWEST_PERCENT}, {HIGHEST_PERCENT})) AS threshold_percent"
    )
    sweep = histogram_df.selectExpr("*", thresholds).selectExpr(
        *keys, "threshold_percent", *alias_expressions(count_exprs)
    )
    return with_columns(sweep, METRICS)


def select_best_thresholds(
    sweep: DataFrame, keys: Sequence[str], objectives: Sequence[str] = tuple(OBJECTIVES)
) -> DataFrame:
    """Select the best sweep row per group and objective, breaking ties by lowest threshold."""
    row_struct = (
        f"struct(threshold_percent, {', '.join([*COUNTS, *METRICS])}) AS chosen"
    )

    def build_argmax_expr(objective: str) -> str:
        metric = OBJECTIVES[objective]
        return (
            f"min(IF({metric} IS NULL, NULL, struct(-{metric}, {row_struct}))).chosen"
        )

    best_df = aggregate(
        sweep.groupBy(*keys),
        {f"best_{name}": build_argmax_expr(name) for name in objectives},
    )
    explode_expr = explode_rows(
        [{"objective": literal(name), "chosen": f"best_{name}"} for name in objectives]
    )
    unpivoted_df = best_df.selectExpr(*keys, explode_expr).filter("chosen IS NOT NULL")
    return unpivoted_df.select(*keys, "objective", "chosen.*")
