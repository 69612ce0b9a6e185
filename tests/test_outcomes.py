"""Test portfolio outcomes on datasets small enough to verify by hand."""

from io import StringIO

import pandas as pd
import pytest

from riskloom.operators import allocation, outcomes, rebalancing, resampling
from riskloom.operators.returns import build_market_history, symbol_returns
from tests.compare import assert_same_rows, to_sorted_rows
from tests.market import TRADING_DAYS, frame, make_quote, quotes_from_returns

# Every series has an odd length, so a million draws give the same medians for any seed.
STABLE_RETURNS = {
    "AAA": [2, -4, 1, 3, -1, 8, -8],
    "BBB": [-1, -2, 3, -0.5, 1, -8, 8],
    "CCC": [0, -1, 0, 2, 0],
    "DDD": [1, -2, 0.5, 4, -0.5],
}
# Daily percent changes of four listed securities from 3 to 16 January 2019.
JANUARY_2019_RETURNS = """
     AAPL        GE        GS       OIL
-9.960737  0.124224 -1.464863  1.089566
 4.268930  2.109183  3.268249  2.395393
-0.222583  6.196834  0.554128  0.934542
 1.906312 -2.059493 -0.369281  2.054007
 1.698174 -0.700937  0.627249  5.082178
 0.319617  5.176479 -0.266335  0.721021
-0.981801  0.000000  0.528405 -1.817180
-1.503706 -0.447429  1.011704 -2.075155
 2.046672 -1.910114  0.665847  3.188245
 1.221660  2.863682  9.543660  0.296018
"""


def make_market_history(spark, quotes):
    return build_market_history(symbol_returns(frame(spark, "daily_quotes", quotes)))


def make_portfolios_df(spark, *ticker_lists):
    rows = [
        (portfolio_id, 100_000, None, tickers)
        for portfolio_id, tickers in enumerate(ticker_lists, start=1)
    ]
    return frame(spark, "portfolios", rows)


def collect_statuses(portfolios_df, history, **options):
    assessed = outcomes.assess_portfolios(portfolios_df, history, **options)
    return to_sorted_rows(
        outcomes.portfolio_status(portfolios_df, assessed).drop("total_amount")
    )


@pytest.fixture(scope="module")
def stable(spark):
    return make_market_history(spark, quotes_from_returns(STABLE_RETURNS))


def test_ticker_list_explodes_to_one_row_per_distinct_symbol(spark):
    positions_df = allocation.equal_allocation(make_portfolios_df(spark, "W,X, Y,Z,W"))
    expected = [(symbol, 4, 25_000.0, 0.25) for symbol in "WXYZ"]
    assert_same_rows(
        positions_df.select("symbol", "n_symbols", "amount", "weight"), expected
    )


def test_weights_are_relative_to_portfolio_total_amount(spark):
    lots = [
        (1, 1, "X", 50_000.0, None),
        (2, 1, "Y", 50_000.0, None),
        (3, 1, "Z", 25_000.0, None),
    ]
    positions_df = allocation.net_positions(frame(spark, "holdings", lots))
    weights_df = allocation.position_weights(
        positions_df, make_portfolios_df(spark, "X")
    )
    assert_same_rows(
        weights_df.select("symbol", "weight"), [("X", 0.5), ("Y", 0.5), ("Z", 0.25)]
    )


def test_zero_median_counts_as_losing(spark):
    medians = [("UP", 20.0), ("DOWN", -10.0), ("FLAT", 0.0)]
    risk_df = frame(spark, "symbol string, p50_bp double", medians)
    assert to_sorted_rows(rebalancing.losing_symbols(risk_df).select("symbol")) == [
        ("DOWN",),
        ("FLAT",),
    ]
    assert to_sorted_rows(rebalancing.gaining_symbols(risk_df).select("symbol")) == [
        ("UP",)
    ]


@pytest.mark.parametrize("trials", [1_000_000, None])
def test_symbol_risk_includes_incomplete_dates(spark, stable, trials):
    positions_df = allocation.equal_allocation(
        make_portfolios_df(spark, "AAA,BBB,CCC,DDD")
    )
    weights_df = rebalancing.rebalance(
        resampling.symbol_risk(positions_df, stable, trials)
    )
    assert_same_rows(
        weights_df.select("symbol", "p05_bp", "p50_bp", "p95_bp", "is_loser", "weight"),
        [
            ("AAA", -200, 25, 200, False, 0.375),
            ("BBB", -200, -12, 200, True, 0.125),
            ("CCC", -25, 0, 50, True, 0.125),
            ("DDD", -50, 13, 100, False, 0.375),
        ],
    )


@pytest.mark.parametrize("trials", [1_000_000, None])
def test_mixed_losing_and_gaining_portfolios(spark, stable, trials):
    portfolios_df = make_portfolios_df(spark, "AAA,BBB,CCC,DDD", "BBB,CCC", "AAA,DDD")
    assert collect_statuses(portfolios_df, stable, trials=trials) == [
        (1, "ok", ["BBB", "CCC"], 97_380, 100_940, 102_820),
        (2, "ok", ["BBB", "CCC"], 99_250, 100_250, 100_750),
        (3, "ok", [], 97_000, 100_750, 103_500),
    ]


def test_resampled_median_of_even_length_series_takes_either_middle_value(spark):
    history = make_market_history(
        spark,
        quotes_from_returns(pd.read_csv(StringIO(JANUARY_2019_RETURNS), sep=r"\s+")),
    )
    identical_portfolios_df = make_portfolios_df(spark, *["GE,GS,OIL,AAPL"] * 60)

    actual = {
        (tuple(losers), *values)
        for _, _, losers, *values in collect_statuses(identical_portfolios_df, history)
    }
    assert actual == {
        ((), 97_450, 101_000, 103_490),
        ((), 97_450, 101_490, 103_490),
        (("GE",), 97_010, 100_880, 103_590),
        (("GE",), 97_010, 101_150, 103_590),
    }
    assert collect_statuses(identical_portfolios_df, history, trials=None)[0][2:] == (
        ["GE"],
        97_010,
        100_880,
        103_590,
    )


def test_status_reports_reason_for_missing_outcomes(spark):
    quotes = [
        make_quote("A", TRADING_DAYS[0], 1.0),
        make_quote("B", TRADING_DAYS[1], 1.0),
        *[make_quote("C", TRADING_DAYS[2], 1.0)] * 2,
    ]
    definitions = [
        (None, "A"),
        (0, None),
        (5, " ,"),
        (5, "C,a"),
        (5, "A,B"),
        (1000, "A,C"),
    ]
    rows = [
        (portfolio_id, total, None, tickers)
        for portfolio_id, (total, tickers) in enumerate(definitions)
    ]
    assert collect_statuses(
        frame(spark, "portfolios", rows),
        make_market_history(spark, quotes),
        trials=None,
    ) == [
        (0, "bad_amount", None, None, None, None),
        (1, "bad_amount", None, None, None, None),
        (2, "no_symbols", None, None, None, None),
        (3, "missing_history", None, None, None, None),
        (4, "no_complete_date", None, None, None, None),
        # C's duplicate quotes are summed, and make the date look complete although A is missing.
        (5, "ok", [], 1010, 1010, 1010),
    ]


@pytest.mark.parametrize("options", [{"trials": 0}, {"sell_fraction": 1.5}])
def test_invalid_parameters_raise_value_error(spark, stable, options):
    with pytest.raises(ValueError, match=next(iter(options))):
        outcomes.assess_portfolios(make_portfolios_df(spark, "AAA"), stable, **options)
