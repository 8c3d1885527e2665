"""SQL expressions that format strings for display."""

from collections.abc import Mapping

from ordersentry.functions.sql import literal

_LETTER_RUNS = r"\p{L}+|\P{L}+"


def display_name(name: str) -> str:
    """Replace underscores with spaces and apply title case: ``kits_3d`` becomes ``Kits 3D``."""
    tokens = (
        f"regexp_extract_all(replace({name}, '_', ' '), {literal(_LETTER_RUNS)}, 0)"
    )
    return f"array_join(transform({tokens}, run -> upper(left(run, 1)) || lower(substr(run, 2))), '')"


def join_sorted(values: str) -> str:
    """Sort a string array by code point and join it with commas."""
    return f"array_join(sort_array({values}), ',')"


def join_matching_names(conditions: Mapping[str, str]) -> str:
    """Build a comma-separated list of the names whose condition is true, in the given order."""
    names = (
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {', '.join(names)})"
