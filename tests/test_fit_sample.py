"""Tests that training rows are prefiltered to roughly the sample size before ranking."""

from ordersentry.columns import TARGET
from ordersentry.modeling.classifiers import _filter_lowest_draws

COUNTS = {0: 10_000, 1: 10_000}
QUOTAS = {0: 100, 1: 50}


def create_sampling_df(spark, draw_expr: str):
    return spark.range(20_000).selectExpr(
        f"{draw_expr} AS draw", f"int(id % 2) AS {TARGET}"
    )


def test_prefilter_keeps_small_superset_of_sample(spark):
    df = create_sampling_df(spark, "xxhash64(id)")
    candidate_rows = sorted(_filter_lowest_draws(df, COUNTS, QUOTAS).collect())
    all_rows = sorted(df.collect())
    assert len(candidate_rows) < 500
    for label, quota in QUOTAS.items():
        actual, expected = (
            [row for row in rows if row[TARGET] == label]
            for rows in (candidate_rows, all_rows)
        )
        assert actual[:quota] == expected[:quota]


def test_prefilter_keeps_all_rows_for_non_uniform_draws(spark):
    assert (
        _filter_lowest_draws(create_sampling_df(spark, "id"), COUNTS, QUOTAS).count()
        == 20_000
    )
