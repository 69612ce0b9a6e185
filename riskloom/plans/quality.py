"""Query plans for data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import quality
from riskloom.plans import inputs
from riskloom.sources.quote_files import parse_quote_lines
from riskloom.sources.tables import read_table, read_tables


def validate_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report issues that would leave a portfolio with missing or unreliable outcomes."""
    return quality.validate_portfolios(
        *inputs.load_portfolios_and_history(spark, data_dir)
    )


def quote_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each quote file's valid lines and report why the others were rejected."""
    return quality.quote_file_audit(
        parse_quote_lines(read_table(spark, data_dir, "quote_lines"))
    )


def duplicate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate quotes by symbol and date, and count the affected portfolios."""
    return quality.duplicate_quotes(
        *read_tables(spark, data_dir, "daily_quotes", "portfolios")
    )


def unmatched_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed or held symbols with no history, and quoted symbols that no portfolio uses."""
    tables = read_tables(spark, data_dir, "portfolios", "holdings", "daily_quotes")
    return quality.unmatched_symbols(*tables)


def quote_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each symbol's quotes for missing, invalid or inconsistent values."""
    return quality.quote_value_audit(
        *read_tables(spark, data_dir, "daily_quotes", "trading_days")
    )


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading days missing from each symbol's history."""
    trading_days = read_table(spark, data_dir, "trading_days")
    return quality.quote_gaps(inputs.returns(spark, data_dir), trading_days)


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least three unchanged prices."""
    return quality.stale_price_runs(inputs.returns(spark, data_dir))


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's outlier returns, which usually indicate bad prices or stock splits."""
    return quality.return_outliers(inputs.returns(spark, data_dir))


def adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect splits and dividends in the stored prices."""
    return quality.adjustment_events(read_table(spark, data_dir, "daily_prices"))


def dirty_quote_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate quotes and outliers affect each portfolio's VaR and expected shortfall."""
    tables = read_tables(spark, data_dir, "portfolios", "holdings")
    return quality.dirty_quote_impact(*tables, inputs.returns(spark, data_dir))
