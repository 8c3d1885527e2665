"""Approximate reports stay within their error bounds, and reports handle empty input."""

import math

import numpy as np
import pandas as pd
import pytest

from ordersentry.catalog import QUERIES
from ordersentry.reports import queries
from ordersentry.sources.schemas import SOURCE_TABLES, ITEMS, PAYMENTS, PRODUCTS
from ordersentry.sources.storage import create_local_dataframe
from tests.support import collect_by_key, get_sample_dir


def test_approx_distinct_profile(spark):
    data_dir = get_sample_dir("sf0.1")
    rows = collect_by_key(
        queries.approx_distinct_profile(spark, data_dir), "table_name", "column_name"
    )
    for source in SOURCE_TABLES:
        for name, values in pd.read_parquet(
            f"{data_dir}/{source.name}.parquet"
        ).items():
            row = rows.pop((source.name, name))
            distinct_count = values.nunique()
            assert row.value_count == values.count()
            assert abs(row.distinct_estimate - distinct_count) <= 0.05 * distinct_count
            if values.dtype == object:
                assert row.variable_group == (
                    "cat_but_car" if distinct_count > 20 else "cat"
                )
            else:
                assert row.variable_group == (
                    "num_but_cat" if distinct_count < 10 else "num"
                )
    assert not rows


def test_approx_outlier_limits(spark):
    data_dir = get_sample_dir("sf0.1")
    rows = collect_by_key(queries.approx_outlier_limits(spark, data_dir), "variable")
    for source in (ITEMS, PAYMENTS, PRODUCTS):
        pdf = pd.read_parquet(f"{data_dir}/{source.name}.parquet")
        for name, column in pdf.select_dtypes("number").items():
            row = rows.pop(name)
            values = np.sort(column.dropna())
            for p, estimate in {0.05: row.q05, 0.5: row.q50, 0.95: row.q95}.items():
                min_rank = (p - 0.001) * len(values)
                max_rank = (p + 0.001) * len(values)
                assert (
                    values[math.floor(min_rank) - 1]
                    <= estimate
                    <= values[math.ceil(max_rank)]
                )
            assert row.value_count == len(values)
            assert row.up_limit == row.q95 + 1.5 * (row.q95 - row.q05)
            assert (
                row.outlier_count
                == ((values < row.low_limit) | (values > row.up_limit)).sum()
            )
    assert not rows


@pytest.mark.parametrize(
    ("name", "count", "first_row_ends"),
    [
        ("dashboard_kpis", 1, (0, 0, None, None, None, None)),
        ("risk_context_summary", 1, ("overall", 1, "all", 0, None)),
        ("source_quality_report", 29, ("order_id", 0, 0, None, 0)),
        ("approx_outlier_limits", 10, (0, None, None, None, None, None, 0)),
        ("approx_distinct_profile", 40, (0, 0, "cat")),
        ("prediction_kpis", 2, (0, None, 0)),
        ("fit_linear_risk_model", 0, ()),
        ("smote_oversample", 0, ()),
        ("model_ranking", 0, ()),
        ("validate_requests", 0, ()),
    ],
)
def test_queries_handle_empty_tables(spark, empty_dir, name, count, first_row_ends):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert len(rows) == count
    assert not rows or rows[0][-len(first_row_ends) :] == first_row_ends
