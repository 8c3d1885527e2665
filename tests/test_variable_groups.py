"""Column classification stays exact even though only some columns get a cardinality sketch."""

from ordersentry.operators import cardinality


def test_counts_trailing_values_and_sketches_only_ambiguous_columns(spark, monkeypatch):
    input_df = spark.range(3000, numPartitions=1).selectExpr(
        "id",
        "string(id) AS name",
        "id % 9 AS nine",
        "int(NULL) AS blank",
        "IF(id < 2991, 63, id - 2991) AS late_ten",
        "IF(id < 2991, -1, 64 * (id - 2991)) AS wide_ten",
        "string(greatest(id, 2979)) AS late_text",
        "id % 2 / 2 AS halves",
    )
    original_profile = cardinality.cardinality_profile
    sketched_columns = []
    expected = {
        row.column_name: row.variable_group
        for row in original_profile(input_df).collect()
    }
    monkeypatch.setattr(
        cardinality,
        "cardinality_profile",
        lambda df: sketched_columns.extend(df.columns) or original_profile(df),
    )
    groups = cardinality.classify_columns(input_df)
    assert groups == expected and list(groups) == input_df.columns
    assert sketched_columns == ["wide_ten", "late_text", "halves"]
