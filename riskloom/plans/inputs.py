"""Input loaders shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.allocation import portfolio_symbols
from riskloom.operators.book import Book
from riskloom.operators.closes import consolidate_closes
from riskloom.operators.returns import build_market_history, symbol_returns
from riskloom.operators.scenarios import portfolio_daily_returns
from riskloom.operators.series import SeriesTable
from riskloom.sources.lines import filter_accepted
from riskloom.sources.price_files import parse_price_lines
from riskloom.sources.quote_files import parse_quote_lines
from riskloom.sources.tables import read_table, read_tables
from riskloom.sources.versions import Versions
from riskloom.workspace import new_run_dir


def portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "portfolios")


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily returns, one row per symbol and quoted date."""
    return symbol_returns(read_table(spark, data_dir, "daily_quotes"))


def history(
    spark: SparkSession, data_dir: str, symbols_df: DataFrame | None = None
) -> SeriesTable:
    """Load each symbol's packed return series, optionally filtered to ``symbols_df``."""
    return build_market_history(returns(spark, data_dir), symbols_df)


def load_portfolios_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SeriesTable]:
    """Load the portfolio definitions and the return history of their symbols."""
    portfolios_df = portfolios(spark, data_dir)
    return portfolios_df, history(spark, data_dir, portfolio_symbols(portfolios_df))


def load_held_book(
    spark: SparkSession, data_dir: str, whole_market: bool = False
) -> Book:
    """Load actual holdings with history for the held symbols, or all if ``whole_market``."""
    portfolios_df, holdings = read_tables(spark, data_dir, "portfolios", "holdings")
    return Book.held(
        portfolios_df,
        holdings,
        history(spark, data_dir, None if whole_market else holdings),
    )


def load_held_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each held portfolio's daily returns on dates with complete data."""
    return portfolio_daily_returns(load_held_book(spark, data_dir))


def load_consolidated_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, stored tables and raw files into one close and return per symbol and date."""
    tables = read_tables(
        spark, data_dir, "price_updates", "daily_prices", "daily_quotes"
    )
    quote_lines = filter_accepted(
        parse_quote_lines(read_table(spark, data_dir, "quote_lines"))
    )
    price_lines = filter_accepted(
        parse_price_lines(read_table(spark, data_dir, "price_lines"))
    )
    return consolidate_closes(*tables, quote_lines, price_lines)


def new_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return a path for ``name`` in a new version of ``output_dir``, or in the shared workspace."""
    return (
        f"{Versions(spark, output_dir).new()}/{name}"
        if output_dir
        else new_run_dir(spark, name)
    )
