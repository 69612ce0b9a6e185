"""Query plans that run streaming jobs until all available input has been processed.

Rerunning a job with the same ``output`` resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.tables import read_table, read_tables, stream_table
from riskloom.streaming.feed import (
    DailyReturnsJob,
    FeedHealthJob,
    LossAlertsJob,
    PortfolioPnlJob,
)
from riskloom.streaming.quotes import PortfolioRiskJob, SymbolClassificationJob
from riskloom.workspace import new_run_dir


def stream_symbol_classes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each symbol's median daily return and classify it as a loser or gainer."""
    job = SymbolClassificationJob(spark, output or new_run_dir(spark, "symbol-classes"))
    return job.catch_up(stream_table(spark, data_dir, "daily_quotes"))


def stream_portfolio_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each held portfolio's worst, most likely and best value."""
    tables = read_tables(spark, data_dir, "portfolios", "holdings")
    job = PortfolioRiskJob(*tables, output or new_run_dir(spark, "portfolio-risk"))
    return job.catch_up(stream_table(spark, data_dir, "daily_quotes"))


def stream_daily_returns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each symbol's daily closes and returns from the feed, including late corrections."""
    job = DailyReturnsJob(spark, output or new_run_dir(spark, "daily-returns"))
    return job.catch_up(stream_table(spark, data_dir, "price_updates"))


def stream_portfolio_pnl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each portfolio's intraday P&L relative to each day's open."""
    job = PortfolioPnlJob(
        read_table(spark, data_dir, "holdings"), output or new_run_dir(spark, "pnl")
    )
    return job.catch_up(stream_table(spark, data_dir, "price_updates"))


def stream_loss_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the days on which a symbol's loss since the open exceeded its historical worst case."""
    quotes = read_table(spark, data_dir, "daily_quotes")
    job = LossAlertsJob(quotes, output or new_run_dir(spark, "alerts"))
    return job.catch_up(stream_table(spark, data_dir, "price_updates"))


def stream_feed_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count late, duplicate and invalid feed updates per symbol and hour."""
    job = FeedHealthJob(spark, output or new_run_dir(spark, "feed-health"))
    return job.catch_up(stream_table(spark, data_dir, "price_updates"))
