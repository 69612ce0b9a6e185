"""Query plans for risk metrics based on each portfolio's actual holdings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.numeric import is_positive
from riskloom.operators import (
    allocation,
    attribution,
    exposure,
    ledger,
    measures,
    periods,
)
from riskloom.operators.allocation import net_positions
from riskloom.operators.returns import get_stored_closes
from riskloom.plans import inputs
from riskloom.sources.tables import read_table, read_tables
from riskloom.workspace import checkpoint


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical one-day value at risk (VaR) and expected shortfall at 95% and 99%."""
    return measures.value_at_risk(inputs.load_held_daily_returns(spark, data_dir))


def parametric_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare historical VaR with parametric VaR under a normal distribution."""
    return measures.parametric_var(inputs.load_held_daily_returns(spark, data_dir))


def age_weighted_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worst, most likely and best daily return, weighting recent days more heavily."""
    return measures.age_weighted_var(inputs.load_held_daily_returns(spark, data_dir))


def volatility_scaled_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VaR after rescaling historical returns to the current volatility."""
    return measures.volatility_scaled_var(
        inputs.load_held_daily_returns(spark, data_dir)
    )


def ten_day_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worst, most likely and best ending value over all rolling ten-day windows."""
    return measures.multi_day_risk(
        inputs.load_held_daily_returns(spark, data_dir), horizon=10
    )


def rolling_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily VaR over a trailing 250-day window and flag breaches."""
    return measures.rolling_var(inputs.load_held_daily_returns(spark, data_dir))


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the VaR breach rate is consistent with the expected 5%."""
    return measures.var_backtest(rolling_var(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown and its recovery date."""
    return measures.max_drawdown(inputs.load_held_daily_returns(spark, data_dir))


def tail_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute expected shortfall (the mean loss on the worst 5% of days) to positions."""
    return attribution.tail_contributions(inputs.load_held_book(spark, data_dir))


def incremental_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reduction in VaR from selling each position for cash."""
    return attribution.incremental_var(inputs.load_held_book(spark, data_dir))


def diversification_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the positions' standalone VaR with the VaR of the whole portfolio."""
    return attribution.diversification_benefit(inputs.load_held_book(spark, data_dir))


def volatility_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute daily portfolio volatility to positions."""
    return attribution.volatility_contributions(inputs.load_held_book(spark, data_dir))


def worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five worst days and the position that contributed most to each day's loss."""
    return attribution.worst_days(inputs.load_held_book(spark, data_dir))


def stress_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the buy-and-hold ending value of current positions for each historical period."""
    holdings, history_periods = read_tables(
        spark, data_dir, "holdings", "history_periods"
    )
    history = inputs.history(spark, data_dir, holdings)
    return periods.stress_replay(net_positions(holdings), history, history_periods)


def book_daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical daily P&L across all portfolios and flag the worst 5% of days."""
    holdings = read_table(spark, data_dir, "holdings")
    return exposure.book_daily_pnl(holdings, inputs.returns(spark, data_dir))


def symbol_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's largest holder and its exposure, in dollars and days of turnover."""
    return exposure.symbol_exposure(
        *read_tables(spark, data_dir, "holdings", "daily_prices")
    )


def mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each lot at the latest close, relative to the close as of its purchase date."""
    return exposure.mark_to_market(
        *read_tables(spark, data_dir, "holdings", "daily_prices")
    )


def portfolio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's daily market value and its return excluding cash flows."""
    lots, prices, trading_days = read_tables(
        spark, data_dir, "holdings", "daily_prices", "trading_days"
    )
    closes = checkpoint(
        get_stored_closes(prices).filter(is_positive(col("close_price")))
    )
    return ledger.portfolio_performance(lots, closes, trading_days)


def liquidation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days needed to liquidate each portfolio at 10% of its symbols' turnover."""
    holdings, prices = read_tables(spark, data_dir, "holdings", "daily_prices")
    return exposure.liquidation_days(net_positions(holdings), prices)


def portfolio_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's net and gross weight, largest position and effective position count."""
    portfolios, holdings = read_tables(spark, data_dir, "portfolios", "holdings")
    weights = allocation.position_weights(net_positions(holdings), portfolios)
    return exposure.portfolio_concentration(weights)


def allocation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trades that restore equal weights across each portfolio's ticker list."""
    return allocation.allocation_drift(
        *read_tables(spark, data_dir, "portfolios", "holdings")
    )
