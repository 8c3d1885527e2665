"""Tests that numeric categories are aggregated before being cast to strings."""

import math

from ordersentry.modeling.encoding import count_categories
from ordersentry.sources.storage import create_local_dataframe


def test_casts_only_distinct_numeric_values_to_string(spark, capsys):
    rows = [(0.0, "a", 1), (-0.0, None, 1), (math.nan, "a", None)]
    df = create_local_dataframe(spark, rows, "code double, state string, flag int")
    counts_df = count_categories(df, df.columns)
    counts_df.explain()
    explode_lines = [
        line for line in capsys.readouterr().out.splitlines() if "posexplode" in line
    ]
    assert explode_lines and not any("as string" in line for line in explode_lines)
    assert sorted(counts_df.collect()) == [
        (0, "0.0", 2),
        (0, "NaN", 1),
        (1, "a", 2),
        (2, "1.0", 2),
    ]
