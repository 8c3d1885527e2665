"""Model comparison: per-class metrics, cross-validation summaries and train/test gaps."""

from pyspark.sql import DataFrame

from ordersentry.evaluation.ranking import DEFAULT_THRESHOLD, score_metrics
from ordersentry.evaluation.thresholds import MIN_RECALL, threshold_sweep
from ordersentry.functions.confusion import COUNTS, METRICS, confusion_counts
from ordersentry.functions.numbers import ratio_or_zero, round_for_comparison
from ordersentry.functions.sql import (
    aggregate,
    explode_rows,
    with_columns,
    double_literal,
    literal,
    alias_expressions,
)

MODEL = "model_name"
AUC_METRICS = ("roc_auc", "pr_auc")
GAP_COLUMNS = tuple(f"{name}_gap" for name in (*METRICS, *AUC_METRICS))
FOLD_METRICS = ("precision", "recall", "f1", "roc_auc")

# False negatives cost more than false positives, so recall has the highest weight.
BUSINESS_SCORE = "0.50D * recall + 0.35D * f1 + 0.15D * pr_auc"
MEETS_TARGET = f"recall >= {double_literal(MIN_RECALL)} AND f1 >= 0.60D"
IS_OVERFIT = f"{round_for_comparison('f2_gap')} > 0.20D"


def classification_report(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each model's per-class precision, recall, F1, support and macro/weighted averages."""

    def build_class_row(label: str, tp: str, fn: str, fp: str) -> dict[str, str]:
        return {
            "label": literal(label),
            "support": f"({tp} + {fn})",
            "predicted_count": f"({tp} + {fp})",
            "correct_count": tp,
            "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
            "recall": ratio_or_zero(tp, f"{tp} + {fn}"),
            "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fn} + {fp}"),
        }

    negative = build_class_row("0", "tn", "fp", "fn")
    positive = build_class_row("1", "tp", "fn", "fp")

    def build_average_row(
        label: str, neg_weight: str, pos_weight: str
    ) -> dict[str, str]:
        row = {"label": literal(label)}
        for name in ("support", "predicted_count", "correct_count"):
            row[name] = f"{negative[name]} + {positive[name]}"
        for name in ("precision", "recall", "f1"):
            weighted_sum = (
                f"{neg_weight} * {negative[name]} + {pos_weight} * {positive[name]}"
            )
            row[name] = ratio_or_zero(weighted_sum, f"{neg_weight} + {pos_weight}")
        return row

    macro_avg = build_average_row("macro avg", "1", "1")
    weighted_avg = build_average_row(
        "weighted avg", negative["support"], positive["support"]
    )
    counts = confusion_counts("y_true = 1", f"y_proba >= {double_literal(threshold)}")
    explode_expr = explode_rows([negative, positive, macro_avg, weighted_avg])
    return aggregate(scores.groupBy(MODEL), counts).selectExpr(MODEL, explode_expr)


def fold_summary(fold_metrics: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of each model's metrics across folds."""
    agg_exprs = {"fold_count": "int(count(*))"}
    for name in FOLD_METRICS:
        agg_exprs |= {
            f"cv_{name}_mean": f"avg({name})",
            f"cv_{name}_std": f"stddev_pop({name})",
        }
    return aggregate(fold_metrics.groupBy(MODEL), agg_exprs)


def compare_models(scores: DataFrame, at_most: int | None = None) -> DataFrame:
    """Return one ranked row per model with test scores, at the threshold that maximises test F2.

    Counts and metrics refer to the test set. The ``at_default`` (test set at 0.50) and
    ``on_train`` structs also hold counts and metrics; the ``_gap`` columns are train minus test.
    ``at_most`` is a known upper bound on the row count of ``scores``.
    """
    scores = scores.filter("dataset IN ('train', 'test')")
    keys = [MODEL, "dataset"]

    def pivot_by_dataset(
        df: DataFrame, group_keys: list[str], prefix: str, columns
    ) -> DataFrame:
        values = f"struct({', '.join(columns)})"
        exprs = {
            prefix + d: f"max(IF(dataset = '{d}', {values}, NULL))"
            for d in ("train", "test")
        }
        return aggregate(df.groupBy(*group_keys), exprs)

    sweep = threshold_sweep(scores, keys).repartition(MODEL)
    pivoted_df = pivot_by_dataset(
        sweep, [MODEL, "threshold_percent"], "", [*COUNTS, *METRICS]
    )
    selection_exprs = {
        "best": "min(struct(-test.f2, threshold_percent, test, train))",
        "at_default": f"max(IF(threshold_percent = {round(100 * DEFAULT_THRESHOLD)}, test, NULL))",
    }
    best_df = aggregate(
        pivoted_df.filter("test IS NOT NULL").groupBy(MODEL), selection_exprs
    )
    auc_df = pivot_by_dataset(
        score_metrics(scores, keys, at_most=at_most), [MODEL], "areas_", AUC_METRICS
    )

    test = {name: f"best.test.{name}" for name in (*COUNTS, *METRICS)}
    test |= {name: f"areas_test.{name}" for name in AUC_METRICS}
    train = {name: expr.replace("test", "train") for name, expr in test.items()}
    comparison_df = best_df.join(auc_df, MODEL).selectExpr(
        MODEL,
        "best.threshold_percent",
        *alias_expressions(test),
        *alias_expressions(
            {
                f"{name}_gap": f"{train[name]} - {test[name]}"
                for name in (*METRICS, *AUC_METRICS)
            }
        ),
        "at_default",
        f"IF(best.train IS NULL, NULL, struct({', '.join(alias_expressions(train))})) AS on_train",
    )
    criteria_exprs = {
        "is_overfit": IS_OVERFIT,
        "business_score": BUSINESS_SCORE,
        "meets_target": MEETS_TARGET,
    }
    order_by = (
        f"meets_target DESC, {round_for_comparison('business_score')} DESC, {MODEL}"
    )
    rank = {"model_rank": f"row_number() OVER (ORDER BY {order_by})"}
    return with_columns(with_columns(comparison_df, criteria_exprs), rank)
