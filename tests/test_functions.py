"""Edge-case tests for scalar SQL expressions."""

from datetime import datetime

import pytest

from ordersentry.functions import numbers, sql, text, tiers, times


def evaluate_expressions(spark, expressions) -> list:
    return list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(spark):
    values = ["it's", "back\\slash\\", "${spark.master}", "two\nlines"]
    values += ["", "é\U0001f9f8", "\\u0041"]
    values += [0.1, 1e-300, -2.5e17, float("inf"), 7, True, None]
    assert evaluate_expressions(spark, map(sql.literal, values)) == values


def test_malformed_timestamps_parse_to_null(spark):
    malformed = [
        "",
        "2018-02-30 10:15:00",
        "2018-02-03",
        "2018-2-3 4:05:06",
        "2018-02-03T04:05:06",
        "2018-02-03 04:05:06.5",
        "2018-02-03 04:05:06\n",
        " 2018-02-03 04:05:06",
        "2018-02-03 24:00:00",
        "0000-01-01 00:00:00",
    ]
    parsed = evaluate_expressions(
        spark, [times.parse_time(sql.literal(value)) for value in malformed]
    )
    assert parsed == [None] * len(malformed)


def test_timestamps_ignore_daylight_saving(spark):
    dst_gap_time = times.parse_time("'2017-10-15 00:30:00'")
    before = times.time_literal("2017-10-14 12:00")
    after = times.time_literal("2017-10-15 12:00")
    expressions = [
        dst_gap_time,
        times.hours_between(before, after),
        times.days_between(before, after),
    ]
    assert evaluate_expressions(spark, expressions) == [
        datetime(2017, 10, 15, 0, 30),
        24.0,
        1,
    ]


def test_days_between_rounds_down(spark):
    start = times.time_literal("2018-01-10 00:00")
    ends = map(
        times.time_literal, ["2018-01-09 23:00", "2018-01-10 01:00", "2018-01-11 01:00"]
    )
    assert evaluate_expressions(
        spark, [times.days_between(start, end) for end in ends]
    ) == [-1, 0, 1]


def test_percent_rounds_half_up(spark):
    fractions = [("1", "32"), ("201", "20000"), ("23", "160"), ("1", "3"), ("0", "0")]
    percentages = evaluate_expressions(
        spark, [numbers.percent(*fraction) for fraction in fractions]
    )
    assert percentages == [3.13, 1.01, 14.38, 33.33, None]


def test_buckets_are_closed_on_the_right(spark):
    labels = [
        numbers.bucket_label(v, (0, 3), "abc")
        for v in ["-1", "0", "1", "3", "4", "NULL"]
    ]
    assert evaluate_expressions(spark, labels) == ["a", "a", "b", "b", "c", None]
    with pytest.raises(ValueError, match="one label more"):
        numbers.bucket_label("1", (0, 3), "ab")


def test_display_names(spark):
    names = ["kits_3d", "LINEN_goods", "café_éclair", "a__b'c", "", "pantry_2"]
    actual = evaluate_expressions(
        spark, [text.display_name(sql.literal(name)) for name in names]
    )
    assert actual == [name.replace("_", " ").title() for name in names]


@pytest.mark.parametrize(
    ("policy", "levels"),
    [
        (
            "api",
            {0.0: "Low", 0.3999: "Low", 0.4: "Medium", 0.6999: "Medium", 0.7: "High"},
        ),
        (
            "ui",
            {
                0.2999: "Low",
                0.3: "Medium",
                0.55: "High",
                0.7499: "High",
                0.75: "Critical",
            },
        ),
    ],
)
def test_probability_at_threshold_gets_higher_risk_level(spark, policy, levels):
    actual = evaluate_expressions(
        spark, [tiers.risk_level(sql.double_literal(p), policy) for p in levels]
    )
    assert actual == list(levels.values())


def test_risk_level_is_null_only_for_null_probability(spark):
    actual = evaluate_expressions(
        spark, [tiers.risk_level(sql.double_literal(p)) for p in (-0.1, 1.5, None)]
    )
    assert actual == ["Low", "High", None]
