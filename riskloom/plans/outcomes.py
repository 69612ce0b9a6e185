"""Query plans for resampled portfolio outcomes and rebalancing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.operators import (
    compounding,
    outcomes,
    rebalancing,
    resampling,
    strategies,
)
from riskloom.operators import trials as trial_tables
from riskloom.operators.allocation import equal_allocation, portfolio_symbols
from riskloom.operators.resampling import SEED, TRIALS
from riskloom.plans import inputs


def rebalanced_outcomes(
    spark: SparkSession, data_dir: str, trials: int = TRIALS, seed: int = SEED
) -> DataFrame:
    """Estimate each portfolio's worst, most likely and best value one day after rebalancing."""
    outcomes_df = outcomes.rebalanced_outcomes(
        *inputs.load_portfolios_and_history(spark, data_dir), trials, seed
    )
    return outcomes_df.select(
        "portfolio_id", "outcome", "losers", "change_bp", "holding_value"
    )


def rebalanced_outcomes_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact rebalanced outcomes that resampling converges to."""
    outcomes_df = outcomes.rebalanced_outcomes(
        *inputs.load_portfolios_and_history(spark, data_dir), trials=None
    )
    return outcomes_df.select(
        "portfolio_id", "outcome", "n_losers", "change_bp", "holding_value"
    )


def symbol_risk(
    spark: SparkSession, data_dir: str, trials: int = TRIALS, seed: int = SEED
) -> DataFrame:
    """Return resampled contribution percentiles and a loser flag per portfolio and listed symbol."""
    portfolios, history = inputs.load_portfolios_and_history(spark, data_dir)
    return resampling.symbol_risk(
        portfolio_symbols(portfolios), history, trials, seed
    ).select(
        "portfolio_id",
        "symbol",
        "n_scenarios",
        "p05_bp",
        "p50_bp",
        "p95_bp",
        "is_loser",
    )


def portfolio_risk(
    spark: SparkSession, data_dir: str, trials: int = TRIALS, seed: int = SEED
) -> DataFrame:
    """Estimate each held portfolio's worst, most likely and best daily return by resampling."""
    return resampling.portfolio_risk(
        inputs.load_held_daily_returns(spark, data_dir), trials, seed
    )


def resample_rows(
    spark: SparkSession, data_dir: str, trials: int = TRIALS, seed: int = SEED
) -> DataFrame:
    """Count how often each (symbol, date) is sampled for each portfolio's ticker list."""
    portfolios, history = inputs.load_portfolios_and_history(spark, data_dir)
    return trial_tables.resample_rows(
        portfolio_symbols(portfolios), history, trials, seed
    )


def resample_dates(
    spark: SparkSession, data_dir: str, trials: int = TRIALS, seed: int = SEED
) -> DataFrame:
    """Count how often each complete date is sampled for each held portfolio."""
    return trial_tables.resample_dates(
        inputs.load_held_daily_returns(spark, data_dir), trials, seed
    )


def trial_convergence(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Measure how each resampled worst case converges as the trial count increases."""
    return resampling.trial_convergence(
        inputs.load_held_daily_returns(spark, data_dir), seed=seed
    )


def rebalance_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trades that sell half of each loser and split the proceeds among the gainers."""
    portfolios, history = inputs.load_portfolios_and_history(spark, data_dir)
    symbol_risk_df = resampling.symbol_risk(
        equal_allocation(portfolios), history, trials=None
    )
    return rebalancing.rebalance_trades(symbol_risk_df).select(
        "portfolio_id",
        "symbol",
        col("p50_bp").alias("median_bp"),
        "is_loser",
        "n_losers",
        "old_amount",
        "trade_amount",
        "new_amount",
        "new_weight",
    )


def sell_fraction_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the outcomes of selling 0%, 25%, 50%, 75% and 100% of each loser."""
    return strategies.sell_fraction_sweep(
        *inputs.load_portfolios_and_history(spark, data_dir)
    )


def walk_forward_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly weights derived from a three-month lookback against equal weights."""
    portfolios = inputs.portfolios(spark, data_dir)
    returns = inputs.returns(spark, data_dir)
    return strategies.walk_forward_rebalance(portfolios, returns)


def compounded_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly rebalancing, with holdings carried forward, against buy-and-hold."""
    portfolios = inputs.portfolios(spark, data_dir)
    returns = inputs.returns(spark, data_dir)
    return compounding.compounded_rebalancing(portfolios, returns)


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise month-to-month transitions between the loser and gainer classes."""
    return strategies.class_transitions(inputs.returns(spark, data_dir))
