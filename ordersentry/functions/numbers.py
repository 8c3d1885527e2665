"""SQL expressions for ratios, percentages and bucketing."""

import math
from collections.abc import Sequence

from ordersentry.functions.sql import double_literal, literal_at, flag, literal


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite doubles with null."""
    return f"IF(abs({value}) < {double_literal(math.inf)}, {value}, NULL)"


def ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or null if the denominator is zero or null."""
    return f"try_divide({numerator}, {denominator})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return f"coalesce({ratio(numerator, denominator)}, 0D)"


def percent(numerator: str, denominator: str) -> str:
    """Return the ratio of two counts as a percentage, rounded half up to two decimals.

    Integer arithmetic avoids floating-point error at exact halfway values.
    """
    return f"((20000L * {numerator} + {denominator}) DIV nullif(2L * {denominator}, 0)) / 100D"


def round_for_comparison(value: str) -> str:
    """Round to nine decimals so that summation order cannot change a threshold comparison."""
    return f"round({value}, 9)"


def bucket_index(value: str, limits: Sequence[float]) -> str:
    """Return the zero-based, right-closed bucket index: the number of limits below ``value``."""
    return (
        "(" + " + ".join(flag(f"{value} > {literal(limit)}") for limit in limits) + ")"
    )


def bucket_label(value: str, limits: Sequence[float], labels: Sequence[str]) -> str:
    """Return the label of the right-closed bucket containing ``value``, or null for null input."""
    if len(labels) != len(limits) + 1:
        raise ValueError("There must be one label more than there are limits")
    return (
        f"IF({value} IS NULL, NULL, {literal_at(labels, bucket_index(value, limits))})"
    )
