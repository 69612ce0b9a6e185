"""Queries for portfolio optimisation, fitted risk models and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.models import (
    bootstrap,
    copula,
    factors,
    forecasts,
    garch,
    hedges,
    imputation,
    limits,
    regimes,
    risk_groups,
    tails,
    weights,
)
from riskloom.operators import market
from riskloom.operators.allocation import net_positions, position_weights
from riskloom.operators.resampling import SEED
from riskloom.operators.scenarios import portfolio_daily_returns
from riskloom.plans import inputs
from riskloom.sources.tables import read_table, read_tables
from riskloom.sources.versions import writer_with_success_marker

# Forecast models are trained on returns before this date and scored on those on or after it.
TRAINING_CUTOFF = date(2023, 9, 1)


def min_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's long-only minimum-variance weights."""
    return weights.min_variance_weights(
        *inputs.load_portfolios_and_history(spark, data_dir)
    )


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that give every symbol in a portfolio an equal risk contribution."""
    return weights.risk_parity_weights(
        *inputs.load_portfolios_and_history(spark, data_dir)
    )


def min_shortfall_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-only weights that minimise expected shortfall on the worst 5 percent of days."""
    return weights.min_shortfall_weights(
        *inputs.load_portfolios_and_history(spark, data_dir)
    )


def rebalance_to_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halve positions until each portfolio's worst-case loss is at most 1.5 percent."""
    return limits.rebalance_to_limit(inputs.load_held_book(spark, data_dir))


def best_hedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the non-held symbol and hedge ratio that minimise each portfolio's variance."""
    return hedges.best_hedges(inputs.load_held_book(spark, data_dir, whole_market=True))


def var_confidence_interval(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Bootstrap a confidence interval for each portfolio's value at risk."""
    return bootstrap.var_confidence_interval(
        inputs.load_held_daily_returns(spark, data_dir), seed=seed
    )


def ten_day_bootstrap(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Bootstrap the worst, most likely and best sum of ten independently sampled daily returns."""
    return bootstrap.multi_day_bootstrap(
        inputs.load_held_daily_returns(spark, data_dir), horizon=10, seed=seed
    )


def tail_model_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each portfolio's 99.9 percent daily value at risk from a fit to its loss tail."""
    return tails.tail_model_var(inputs.load_held_daily_returns(spark, data_dir))


def factor_model_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value at risk with a one-factor market model, even if symbols share no dates."""
    portfolios, holdings = read_tables(spark, data_dir, "portfolios", "holdings")
    positions = position_weights(net_positions(holdings), portfolios)
    return market.factor_model_var(positions, inputs.returns(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the market regime on each date as calm or stressed."""
    return regimes.detect_market_regimes(inputs.history(spark, data_dir))


def regime_portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's worst, most likely and best daily return per market regime."""
    book = inputs.load_held_book(spark, data_dir, whole_market=True)
    regime_labels = regimes.detect_market_regimes(book.history)
    return regimes.regime_portfolio_risk(portfolio_daily_returns(book), regime_labels)


def return_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Student's t distribution to each symbol's returns to measure tail heaviness."""
    return copula.fit_return_distributions(inputs.history(spark, data_dir))


def copula_portfolio_risk(
    spark: SparkSession,
    data_dir: str,
    n_scenarios: int = copula.DEFAULT_N_SCENARIOS,
    seed: int = SEED,
) -> DataFrame:
    """Estimate value at risk and expected shortfall by copula simulation of fat-tailed returns."""
    portfolios, holdings = read_tables(spark, data_dir, "portfolios", "holdings")
    history = inputs.history(spark, data_dir)
    return copula.copula_portfolio_risk(
        portfolios, holdings, history, n_scenarios, seed=seed
    )


def return_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily scores of the top three market factors; write ``loadings`` under ``output``."""
    factor_model = factors.return_factors(inputs.returns(spark, data_dir))
    writer_with_success_marker(factor_model.loadings).parquet(
        inputs.new_output_path(spark, output, "loadings")
    )
    return factor_model.scores


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model to each symbol and forecast its next-day volatility."""
    return garch.garch_volatility(inputs.returns(spark, data_dir))


def symbol_risk_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all symbols into four risk profiles."""
    return risk_groups.symbol_risk_groups(inputs.returns(spark, data_dir))


def impute_missing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing returns, along with held-out known returns for validation."""
    trading_days = read_table(spark, data_dir, "trading_days")
    return imputation.impute_missing_returns(
        inputs.returns(spark, data_dir), trading_days
    )


def next_day_var_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each symbol's next-day value at risk; save the ``model`` under ``output``."""
    returns = inputs.returns(spark, data_dir)
    model_path = inputs.new_output_path(spark, output, "model")
    return forecasts.next_day_var_model(returns, TRAINING_CUTOFF, model_path)


def next_month_gainer_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each symbol's next-month gain probability; save the ``model`` under ``output``."""
    returns = inputs.returns(spark, data_dir)
    model_path = inputs.new_output_path(spark, output, "model")
    return forecasts.next_month_gainer_model(returns, TRAINING_CUTOFF, model_path)
