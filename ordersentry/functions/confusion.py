"""Confusion matrix counts and derived metrics."""

from ordersentry.functions.numbers import ratio_or_zero

COUNTS = ("tp", "fp", "fn", "tn")

# Expressions over the four count columns; each is 0 when its denominator is 0.
METRICS = {
    "accuracy": ratio_or_zero("tp + tn", "tp + fp + fn + tn"),
    "precision": ratio_or_zero("tp", "tp + fp"),
    "recall": ratio_or_zero("tp", "tp + fn"),
    "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
    "f2": ratio_or_zero("5 * tp", "5 * tp + fp + 4 * fn"),
}


def confusion_counts(actual: str, predicted: str) -> dict[str, str]:
    """Build the confusion matrix aggregates, ignoring rows where either condition is null."""
    return {
        "tp": f"count_if(({actual}) AND ({predicted}))",
        "fp": f"count_if(NOT ({actual}) AND ({predicted}))",
        "fn": f"count_if(({actual}) AND NOT ({predicted}))",
        "tn": f"count_if(NOT ({actual}) AND NOT ({predicted}))",
    }
