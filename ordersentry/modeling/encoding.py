"""Mode imputation and one-hot encoding, fitted on the training set.

The vocabulary is a DataFrame applied with joins, so it has no size limit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersentry.functions.sql import (
    aggregate,
    posexplode_cells,
    literal_at,
    literal,
    quoted,
    union_all,
)
from ordersentry.operators.cardinality import get_string_columns
from ordersentry.operators.running import with_row_number
from ordersentry.sources.storage import materialize


def category_string_expr(feature: str, is_string: bool) -> str:
    """Return SQL for a feature's category string. Equal numbers match regardless of their type."""
    return quoted(feature) if is_string else f"CAST({quoted(feature)} + 0D AS STRING)"


def count_categories(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``block`` (the feature index), ``value`` and ``frequency`` per non-null category."""
    string_cols = get_string_columns(train_df)

    # Casting a number to a string costs more than counting it, so cast after aggregating.
    def count_by_type(is_string: bool) -> DataFrame:
        feature_indices = [
            i for i, name in enumerate(features) if (name in string_cols) == is_string
        ]
        value_exprs = (quoted(features[i]) for i in feature_indices)
        unpivoted_df = train_df.selectExpr(
            posexplode_cells(value_exprs, "string" if is_string else "double")
        )
        grouped = unpivoted_df.filter("value IS NOT NULL").groupBy("slot", "value")
        return aggregate(grouped, {"frequency": "count(*)"}).selectExpr(
            f"{literal_at(feature_indices, 'slot', 'int')} AS block",
            f"{category_string_expr('value', is_string)} AS value",
            "frequency",
        )

    return union_all(map(count_by_type, (True, False)))


def fit_vocabulary(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``feature``, ``value``, zero-based ``position`` and ``fills_nulls`` per indicator.

    Positions follow the given feature order, then the values in code point order. Nulls are
    imputed with the feature's mode, using the smallest value to break ties.
    """
    counts_df = materialize(count_categories(train_df, features))
    modes_df = aggregate(
        counts_df.groupBy("block"), {"fill": "min(struct(-frequency, value)).value"}
    )
    numbered_df = with_row_number(
        counts_df, "number", ["block", "value"], at_most=counts_df.count()
    )
    return numbered_df.join(modes_df, "block").selectExpr(
        f"{literal_at(features, 'block')} AS feature",
        "value",
        "CAST(number - 1 AS INT) AS position",
        "value = fill AS fills_nulls",
    )


def get_indicator_names(vocabulary_df: DataFrame) -> DataFrame:
    """Return each indicator's ``position`` and ``name`` (``<feature>_<value>``) in vector order."""
    return vocabulary_df.selectExpr(
        "position", "feature || '_' || value AS name"
    ).orderBy("position")


def with_category_indices(
    df: DataFrame, vocabulary_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``<feature>_index``, each feature's one-hot position, or null for an unseen category."""
    string_cols = get_string_columns(df)
    for name in features:
        lookup_df = vocabulary_df.filter(f"feature = {literal(name)}").selectExpr(
            "explode(IF(fills_nulls, array(value, NULL), array(value))) AS _category",
            f"position AS {quoted(name + '_index')}",
        )
        join_condition = F.expr(
            f"{category_string_expr(name, name in string_cols)} <=> _category"
        )
        df = df.join(lookup_df, join_condition, "left").drop("_category")
    return df
