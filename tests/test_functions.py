from datetime import date

import pytest

from riskloom.functions.dates import days_between, parse_strict_date
from riskloom.functions.formatting import format_fixed, format_percent
from riskloom.functions.probability import (
    is_probability,
    kolmogorov_tail,
    logit,
    sigmoid,
)
from riskloom.functions.sql import literal, is_in, right_closed_bin


def evaluate(spark, expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_days_between_floors_24_hour_periods_regardless_of_timezone(strained_spark):
    end_times = [
        "2024-09-08 00:30",
        "2024-09-07 23:30",
        "2024-09-09 00:29:59.999999",
        "2024-09-09 00:30",
        "1901-01-01",
    ]
    expressions = [
        days_between("TIMESTAMP_NTZ '2024-09-08 00:30'", f"TIMESTAMP_NTZ '{end}'")
        for end in end_times
    ]
    assert evaluate(strained_spark, expressions) == [
        0,
        -1,
        0,
        1,
        (date(1901, 1, 1) - date(2024, 9, 9)).days,
    ]


def test_parse_strict_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-09",
        "2024-02-09 ",
        "2024-02-09\n",
        "2024-02-09T00",
    ]
    invalid += ["0000-01-01", "２０２４-02-09", ""]
    parsed = evaluate(
        spark, [parse_strict_date(literal(text)) for text in ["2024-02-29", *invalid]]
    )
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid)


def test_literals_round_trip_through_sql_parser(spark):
    texts = [
        "it's",
        'say "x"',
        "back\\slash\\",
        "\\n",
        "a\nb",
        "${spark.app.name}",
        "100%_",
        "😀",
    ]
    values = [*texts, 0.1, 1e-300, 2**40, None]
    assert evaluate(spark, map(literal, values)) == values


def test_is_in_returns_false_for_empty_list(spark):
    assert evaluate(spark, [is_in("'a'", []), is_in("'a'", ["a", "b"])]) == [
        False,
        True,
    ]


def test_bins_include_upper_edge(spark):
    ages = (0.0, 25.0, 25.01, 120.5, None)
    bins = [
        right_closed_bin(literal(age), (0, 25, 120), ("young", "old")) for age in ages
    ]
    assert evaluate(spark, bins) == [None, "young", "old", None, None]


def test_probabilities_exclude_nan_and_have_finite_log_odds(spark):
    values = (0.0, 1.0, -0.1, 1.2, float("nan"))
    assert evaluate(spark, [is_probability(literal(value)) for value in values]) == [
        True,
        True,
        False,
        False,
        False,
    ]
    round_trips = evaluate(
        spark, [sigmoid(logit(literal(value))) for value in (0.0, 0.3, 1.0)]
    )
    assert round_trips == pytest.approx([1e-7, 0.3, 1 - 1e-7])


def test_kolmogorov_tail_matches_known_critical_values(spark):
    p_values = evaluate(
        spark, [kolmogorov_tail(literal(z)) for z in (0.05, 0.1, 1.3581, 1.9495, 30.0)]
    )
    assert p_values == pytest.approx([1, 1, 0.05, 0.001, 0], rel=1e-3)


def test_formatting_rounds_half_up_ignoring_floating_point_error(spark):
    expressions = [
        format_fixed("0.04204999999999D", 4),
        format_fixed("0D", 4),
        format_fixed("1234.5D", 2),
        format_percent("0.075D", 2),
        format_percent("1D", 1),
    ]
    assert evaluate(spark, expressions) == [
        "0.0421",
        "0.0000",
        "1234.50",
        "7.50%",
        "100.0%",
    ]
