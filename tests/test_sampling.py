"""Splits, folds and samples have exact sizes and do not depend on row order."""

from collections import Counter

import pytest

from ordersentry import Settings
from ordersentry.columns import TARGET
from ordersentry.modeling import queries
from ordersentry.modeling.inputs import assign_folds, split_orders
from ordersentry.operators import sampling
from tests.support import run_sql, get_sample_dir


def orders(spark, num_normal: int, num_problems: int):
    df = spark.range(num_normal + num_problems)
    return df.selectExpr(
        "string(id) AS order_id", f"int(id >= {num_normal}) AS {TARGET}"
    )


def parts(df, split) -> dict:
    rows = df.selectExpr("order_id", TARGET, split.part).collect()
    return {order_id: (label, part) for order_id, label, part in rows}


@pytest.mark.parametrize(
    ("normal", "problems", "sizes"),
    [
        (1003, 48, {0: [201, 76, 726], 1: [10, 38, 0]}),
        (2, 13, {0: [0, 2, 0], 1: [3, 4, 6]}),
        (10, 0, {0: [2, 8, 0], 1: [0, 0, 0]}),
        (0, 0, {0: [0, 0, 0], 1: [0, 0, 0]}),
    ],
)
def test_split_sizes_match_quotas(spark, normal, problems, sizes):
    df = orders(spark, normal, problems)
    split = split_orders(df)
    counts = Counter(parts(df, split).values())
    assert split.sizes == sizes
    assert {
        label: [counts[label, part] for part in range(3)] for label in sizes
    } == sizes


def test_split_depends_on_seed_not_row_order(spark):
    df = orders(spark, 400, 50)
    shuffled_df = df.orderBy("order_id", ascending=False).repartition(5)
    baseline = parts(df, split_orders(df))
    assert parts(shuffled_df, split_orders(shuffled_df)) == baseline
    assert parts(df, split_orders(df, Settings(seed=1))) != baseline


def test_folds_are_independent_of_split(spark):
    df = orders(spark, 2000, 0)
    split = parts(df, split_orders(df))
    folds = parts(df, assign_folds(df))
    test_rows_per_fold = Counter(
        folds[key][1] for key, (_, part) in split.items() if part == 0
    )
    assert all(50 < test_rows_per_fold[fold] < 110 for fold in range(5))


def test_fold_sizes_differ_by_at_most_one():
    for num_normal in range(12):
        for num_problems in range(12):
            sizes = sampling.compute_fold_quotas({0: num_normal, 1: num_problems}, 5)
            assert (sum(sizes[0]), sum(sizes[1])) == (num_normal, num_problems)
            for fold_sizes in (
                sizes[0],
                sizes[1],
                [a + b for a, b in zip(*sizes.values())],
            ):
                assert max(fold_sizes) - min(fold_sizes) <= 1


def test_split_rejects_duplicate_keys(spark):
    df = spark.range(10).selectExpr("'same' AS order_id", f"0 AS {TARGET}")
    with pytest.raises(ValueError, match="unique"):
        split_orders(df)


@pytest.fixture(scope="module")
def class_sizes():
    counts = run_sql(
        get_sample_dir("sf0.01"),
        """SELECT count(*) AS n FROM shop_orders
           WHERE order_status IN ('delivered', 'canceled', 'unavailable')
             AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')
                 BETWEEN '2017-01-01' AND '2018-08-31 23:59:59'
           GROUP BY order_status <> 'delivered' ORDER BY order_status <> 'delivered'""",
    )
    return counts["n"].to_pylist()


def test_split_query(spark, class_sizes):
    pdf = queries.stratified_split(spark, get_sample_dir("sf0.01")).toPandas()
    train_pdf = pdf[pdf.dataset == "train"]
    assert list(pdf.groupby(TARGET).size()) == class_sizes
    assert list(train_pdf.groupby(TARGET).size()) == [
        n - round(n / 5) for n in class_sizes
    ]
    assert list(train_pdf.groupby(TARGET).class_weight.sum()) == pytest.approx(
        [len(train_pdf) / 2] * 2
    )
    assert list(pdf.groupby(TARGET).class_weight.nunique()) == [1, 1]


def test_fold_query(spark, class_sizes):
    pdf = queries.stratified_folds(spark, get_sample_dir("sf0.01")).toPandas()
    assert list(pdf.groupby(TARGET).size()) == class_sizes
    for subset in (pdf, pdf[pdf[TARGET] == 0], pdf[pdf[TARGET] == 1]):
        sizes = subset.groupby("fold").size()
        assert list(sizes.index) == [1, 2, 3, 4, 5]
        assert sizes.max() - sizes.min() <= 1


def test_undersampling_query(spark, class_sizes):
    pdf = queries.undersample_majority(spark, get_sample_dir("sf0.01")).toPandas()
    assert list(pdf.groupby(TARGET).size()) == class_sizes
    assert list(pdf.groupby(TARGET).kept.sum()) == [2 * class_sizes[1], class_sizes[1]]
    assert (pdf.class_kept == pdf.groupby(TARGET).kept.transform("sum")).all()
