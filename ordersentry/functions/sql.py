"""Helpers for building column expressions as Spark SQL strings.

A SQL string is parsed with one JVM call per column, whereas the Column API makes several per
operator. On tables with seventy derived columns, this saves seconds of planning for the same plan.
"""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

# The dollar sign is escaped because Spark would expand ${...} inside a string literal.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote and escape a column name for use in an expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bool | int | float | None) -> str:
    """Convert a Python value to a SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.translate(_ESCAPES) + "'"
    if isinstance(value, float):
        return double_literal(value)
    return str(value)


def double_literal(value: float | None) -> str:
    """Return a SQL literal of type double, even when the value is null."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def is_in(value: str, options: Iterable) -> str:
    """Build a predicate that checks whether ``value`` exactly matches one of the options."""
    in_list = ", ".join(map(literal, options))
    return f"{value} IN ({in_list})" if in_list else "false"


def flag(condition: str) -> str:
    """Build an indicator that is 1 if the condition is true and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def lookup(value: str, mapping: Mapping) -> str:
    """Map ``value`` to its expression in ``mapping``, or to null if no key matches."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {result}" for key, result in mapping.items()
    )
    return f"CASE {value} {branches} END" if mapping else "NULL"


def literal_at(values: Iterable, index: str, data_type: str = "string") -> str:
    """Build an expression for the Python value at zero-based ``index``, cast to ``data_type``."""
    return (
        f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<{data_type}>)[{index}]"
    )


def posexplode_cells(
    expressions: Iterable[str], data_type: str, index: str = "slot"
) -> str:
    """Build a generator that unpivots the expressions into (``index``, ``value``) rows.

    Values are cast to ``data_type``. Grouping by the index then aggregates any number of columns
    with one scan and a small plan.
    """
    values = ", ".join(
        f"CAST({expression} AS {data_type})" for expression in expressions
    )
    return (
        f"posexplode(CAST(array({values}) AS ARRAY<{data_type}>)) AS ({index}, value)"
    )


def null_cells(spark: SparkSession, num_slots: int, data_type: str) -> DataFrame:
    """Return one null cell per slot.

    Union this with ``posexplode_cells`` output so that every slot is present even for empty input.
    """
    cells = spark.range(num_slots, numPartitions=1)
    return cells.selectExpr("int(id) AS slot", f"CAST(NULL AS {data_type}) AS value")


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as ``expression AS name``."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def explode_rows(rows: Sequence[Mapping[str, str]]) -> str:
    """Build a generator that explodes each input row into the given rows of named expressions."""
    structs = ", ".join(f"struct({', '.join(alias_expressions(row))})" for row in rows)
    return f"inline(array({structs}))"


def select_definitions(definitions: Mapping, names: Collection[str]) -> dict:
    """Filter ``definitions`` to the given names, preserving definition order."""
    return {
        name: definition for name, definition in definitions.items() if name in names
    }


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace the named columns."""
    columns = {name: F.expr(expression) for name, expression in expressions.items()}
    return df.withColumns(columns) if columns else df


def aggregate(
    data: DataFrame | GroupedData, expressions: Mapping[str, str]
) -> DataFrame:
    """Compute the named aggregates over a DataFrame or grouped data."""
    return data.agg(*map(F.expr, alias_expressions(expressions)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
