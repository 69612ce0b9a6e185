"""Test named queries against hand-calculated results on small tables."""

from riskloom.plans import quality, risk, steps
from tests.compare import assert_same_rows
from tests.market import (
    TRADING_DAYS,
    make_price_bar,
    make_quote,
    quotes_from_returns,
    write_tables,
)

PORTFOLIOS = [(1, 1000, 2, "A,B")]


def make_lots(*symbol_amounts):
    return [(lot_id, 1, *lot, None) for lot_id, lot in enumerate(symbol_amounts)]


def test_adjusted_returns_do_not_treat_stock_split_as_loss(spark, tmp_path):
    closes = [(100.0, 50.0), (55.0, 55.0), (44.0, 44.0)]
    prices = [
        (day, "A", TRADING_DAYS[day], None, None, None, close, 1, adjusted_close)
        for day, (close, adjusted_close) in enumerate(closes)
    ]
    returns_df = steps.adjusted_returns(
        spark, write_tables(tmp_path, daily_prices=prices)
    )
    assert_same_rows(
        returns_df, [("A", TRADING_DAYS[1], 10.0), ("A", TRADING_DAYS[2], -20.0)]
    )


def test_hedge_has_negative_volatility_contribution(spark, tmp_path):
    """A contributes -200, 0 and 200 bp and B offsets half, for a standard deviation of 100 bp."""
    data_dir = write_tables(
        tmp_path,
        portfolios=PORTFOLIOS,
        holdings=make_lots(("A", 500.0), ("B", 500.0)),
        daily_quotes=quotes_from_returns({"A": [-4, 0, 4], "B": [2, 0, -2]}),
    )
    expected = [(1, "A", 100.0, 200.0, 2.0), (1, "B", 100.0, -100.0, -1.0)]
    assert_same_rows(risk.volatility_contributions(spark, data_dir), expected)


def test_short_position_counts_towards_concentration(spark, tmp_path):
    holdings = make_lots(("A", 100.0), ("A", 100.0), ("B", -600.0))
    data_dir = write_tables(tmp_path, portfolios=PORTFOLIOS, holdings=holdings)
    expected = [(1, 2, -0.4, 0.8, "B", 0.75, 0.64 / (0.04 + 0.36))]
    assert_same_rows(risk.portfolio_concentration(spark, data_dir), expected)


def test_least_liquid_position_determines_liquidation_days(spark, tmp_path):
    """At a daily volume of 1000 shares, 10% of mean turnover is $300 for A and $10,000 for B."""
    closes = [("A", 2.0), ("A", 4.0), ("B", 100.0)]
    prices = [
        (day, symbol, TRADING_DAYS[day], *make_price_bar(close))
        for day, (symbol, close) in enumerate(closes)
    ]
    holdings = make_lots(("A", -750.0), ("B", 5000.0), ("UNTRADED", 1.0))
    data_dir = write_tables(tmp_path, holdings=holdings, daily_prices=prices)
    assert_same_rows(risk.liquidation_days(spark, data_dir), [(1, 1, 2.5, "A", 450.0)])


def test_allocation_drift_rebalances_to_equal_weights_across_ticker_list(
    spark, tmp_path
):
    holdings = make_lots(("A", 600.0), ("A", 100.0), ("C", 50.0))
    data_dir = write_tables(tmp_path, portfolios=PORTFOLIOS, holdings=holdings)
    assert_same_rows(
        risk.allocation_drift(spark, data_dir),
        [
            (1, "A", "held", 500.0, 700.0, -200.0),
            (1, "B", "not_held", 500.0, 0.0, 500.0),
            (1, "C", "not_listed", 0.0, 50.0, -50.0),
        ],
    )


def test_duplicate_and_outlier_quotes_inflate_risk(spark, tmp_path):
    """The two worst of 22 days are -90% and a double-counted -3%; after cleaning, -3% and -1%."""
    returns = [-90, -3, *[-1, 1] * 10]
    data_dir = write_tables(
        tmp_path,
        portfolios=PORTFOLIOS,
        holdings=make_lots(("A", 1000.0)),
        daily_quotes=[
            *quotes_from_returns({"A": returns}),
            make_quote("A", TRADING_DAYS[1], -3.0),
        ],
    )
    expected = [(1, 22, 600, 4800.0, 21, 100, 200.0)]
    assert_same_rows(quality.dirty_quote_impact(spark, data_dir), expected)
