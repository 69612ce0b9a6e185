"""Tests for column functions on synthetic well-formed and malformed values."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from riskloom.functions import numeric, quantiles, text
from tests.market import INF, NAN, frame


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, values):
        df = frame(spark, f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def test_to_basis_points_rounds_up_ignoring_floating_point_error(apply):
    percents = [0.001, -0.001, 0.07, 0.1, 3 * (2 / 3), -0.07]
    assert apply(numeric.to_basis_points, "double", percents) == [1, 0, 7, 10, 200, -7]


def test_holding_value_rounds_half_up_for_gains_and_losses(apply):
    values = apply(
        lambda bp: numeric.holding_value(lit(1000), bp), "long", [-25, 25, 0]
    )
    assert values == [998, 1003, 1000]


def test_holding_value_is_exact_for_large_amounts(apply):
    values = apply(
        lambda total: numeric.holding_value(total, lit(90_000)), "long", [10**15]
    )
    assert values == [10**16]


def test_is_finite_and_is_positive_reject_nan_and_infinity(apply):
    values = [0.0, -1.0, 2.0, NAN, INF, -INF, None]
    assert apply(numeric.is_finite, "double", values) == [True] * 3 + [False] * 3 + [
        None
    ]
    positive_flags = apply(numeric.is_positive, "double", values)
    assert positive_flags == [False, False, True, False, False, False, None]


def test_quantile_rank_is_exact_when_the_product_is_an_integer(apply):
    counts = range(1, 500)
    for p, percent in ((0.01, 1), (0.05, 5), (0.07, 7), (0.95, 95)):
        ranks = apply(
            lambda count, p=p: quantiles.quantile_rank(p, count), "long", counts
        )
        assert ranks == [math.ceil(count * percent / 100) for count in counts]


def test_parse_date_accepts_only_valid_iso_dates(apply):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "2024",
        "01/05/2024",
        "2024-01-05T00",
        "0000-01-01",
        "",
    ]
    parsed = apply(text.parse_date, "string", ["2024-02-29", "2024-01-05\n", *invalid])
    assert parsed == [date(2024, 2, 29)] + [None] * 8


def test_parse_decimal_accepts_only_finite_decimal_literals(apply):
    valid = {"1.5": 1.5, "-.5": -0.5, "+2.": 2.0, "1E-2": 0.01}
    invalid = [
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "1f",
        "0x10",
        "1e999",
        "1e",
        ".",
        "",
        "1%",
        "\t1",
        "١",
    ]
    parsed = apply(text.parse_decimal, "string", [*valid, *invalid])
    assert parsed == [*valid.values()] + [None] * len(invalid)


def test_volumes_must_be_integers(apply):
    cases = {
        "700": 700,
        "700.0": 700,
        "7e2": 700,
        "-1": -1,
        "9007199254740993": 2**53 + 1,
    }
    cases |= dict.fromkeys(["700.5", "n/a", "", "1e30", "9" * 20])
    assert apply(text.parse_whole, "string", cases) == list(cases.values())


def test_ticker_symbols_trims_only_spaces_and_preserves_case(apply):
    ticker_lists = ["AAA, BBB,AAA", " ,,", None, "a,A, A,\tA"]
    symbols = apply(text.ticker_symbols, "string", ticker_lists)
    assert symbols == [["AAA", "BBB"], [], [], ["a", "A", " A", "\tA"]]


def test_scenario_key_round_trips_when_symbol_contains_a_comma(apply):
    day = date(2024, 1, 2)
    keys = apply(lambda symbol: text.scenario_key(lit(day), symbol), "string", ["A,B"])
    assert keys == ["2024-01-02,A,B"]
    assert apply(text.split_scenario_key, "string", keys) == [(day, "A,B")]
