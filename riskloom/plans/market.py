"""Queries for market-wide statistics and correlations between symbols."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models import correlation, peers
from riskloom.operators import market
from riskloom.plans import inputs
from riskloom.sources.tables import read_table


def symbol_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's worst, most likely and best daily return, and flag losers."""
    return market.symbol_percentiles(inputs.returns(spark, data_dir))


def approx_return_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate return percentiles by month, by year and overall."""
    return market.approx_return_percentiles(read_table(spark, data_dir, "daily_quotes"))


def approx_portfolios_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily count of portfolios containing a symbol that fell 5 percent or more."""
    portfolios = inputs.portfolios(spark, data_dir)
    return market.approx_portfolios_hit(portfolios, inputs.returns(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the equal-weighted market."""
    returns = inputs.returns(spark, data_dir)
    return market.market_beta(returns, market.market_returns(returns))


def held_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return correlation of each pair of symbols that share a portfolio."""
    return correlation.held_pair_correlations(
        *inputs.load_portfolios_and_history(spark, data_dir)
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols that are held together and have correlated returns."""
    portfolios = inputs.portfolios(spark, data_dir)
    history = inputs.history(spark, data_dir)
    return correlation.correlation_clusters(portfolios, history)


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated symbol pairs (near-substitutes) across the whole market."""
    return peers.correlated_peers(inputs.history(spark, data_dir))
