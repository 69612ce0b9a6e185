"""Query plans that write tables or files under ``output`` (default: a new shared directory)."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import backfill, month_end, prices, quotes
from riskloom.operators.returns import filter_valid_quotes
from riskloom.plans import inputs, steps
from riskloom.sources import quote_files, reports
from riskloom.sources.tables import read_table, read_tables
from riskloom.workspace import checkpoint, new_run_dir


def outcomes_by_period(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the rebalanced outcomes of all portfolios for each requested historical period."""
    tables = read_tables(
        spark, data_dir, "portfolios", "daily_quotes", "history_periods"
    )
    return backfill.backfill_outcomes(*tables, output or new_run_dir(spark, "backfill"))


def consolidate_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish consolidated closes and returns from all sources, with provenance and conflicts."""
    closes = inputs.load_consolidated_closes(spark, data_dir)
    return month_end.publish_history(closes, output or new_run_dir(spark, "history"))


def month_end_risk_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: Collection[date] = (),
) -> DataFrame:
    """Attribute each portfolio's monthly change in value at risk to history, prices and trades."""
    holdings, trading_days = read_tables(spark, data_dir, "holdings", "trading_days")
    closes = checkpoint(
        inputs.load_consolidated_closes(spark, data_dir).drop("source", "n_closes")
    )
    output = output or new_run_dir(spark, "month-end")
    return month_end.run_month_end_close(holdings, closes, trading_days, output, months)


def upsert_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed's new and corrected bars into the stored prices and return the result."""
    tables = read_tables(spark, data_dir, "daily_prices", "price_updates")
    return prices.upsert_prices(*tables, output or new_run_dir(spark, "prices"))


def refresh_returns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored returns from the price feed and return the inserted or updated rows."""
    tables = read_tables(spark, data_dir, "daily_prices", "price_updates")
    return prices.refresh_returns(*tables, output or new_run_dir(spark, "returns"))


def export_quote_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the quote history to per-ticker CSV files and return a summary of the files."""
    history = read_table(spark, data_dir, "daily_quotes")
    return quotes.export_quote_files(history, output or new_run_dir(spark, "export"))


def write_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid quotes to per-ticker files and read them back."""
    output_dir = inputs.new_output_path(spark, output, "quotes")
    valid_df = filter_valid_quotes(read_table(spark, data_dir, "daily_quotes"))
    writable_df = quote_files.quarantine_unwritable_quotes(
        valid_df, f"{output_dir}-unwritable"
    )
    quote_files.write_quotes(writable_df, output_dir)
    return quote_files.read_written_quotes(spark, output_dir)


def write_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the text report for the quote history, without sampling noise, and read it back."""
    output_dir = inputs.new_output_path(spark, output, "report")
    reports.write_report(steps.report_lines(spark, data_dir), output_dir)
    return spark.read.text(output_dir).toDF("line_text")
