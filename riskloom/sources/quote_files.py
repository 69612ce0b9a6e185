"""Readers and writers for quote files: seven price fields, the symbol and the daily percent change.

Jobs write quotes to ``OUTPUT/VERSION/quotes/ticker=SYMBOL/*.csv``. When given such an output
directory, the readers load each ticker from the latest version that contains it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    struct,
    to_csv,
    when,
)

from riskloom.operators.skew import estimate_task_count
from riskloom.session import preferring
from riskloom.sources.lines import filter_accepted, parse_lines, rejected
from riskloom.sources.mounted import new_mounted_path, write_lines
from riskloom.sources.schemas import QUOTE_FILE_SCHEMA, QUOTE_HEADER
from riskloom.sources.text_files import TextFiles, limit_listing_parallelism
from riskloom.sources.versions import (
    Versions,
    extract_folder_name,
    filter_latest_version,
    extract_version,
    writer_with_success_marker,
)


def parse_quote_lines(lines: DataFrame) -> DataFrame:
    """Add typed fields and ``status``. Valid lines have a date, a symbol and a finite return."""
    return parse_lines(
        lines,
        QUOTE_FILE_SCHEMA,
        trade_date="bad_date",
        symbol="no_symbol",
        pct_change="bad_return",
    )


def scan_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse a quote file, directory or glob. Files may be concatenated or headerless."""
    lines = list_quote_files(spark, path).lines()
    return parse_quote_lines(
        _filter_latest_ticker_versions(lines, list_committed_quote_folders(spark, path))
    )


def list_quote_files(spark: SparkSession, path: str) -> TextFiles:
    """The files at ``path``, or those of the versions in force if it is an output folder."""
    folders = list_committed_quote_folders(spark, path)
    return TextFiles(spark, folders or [path], hidden_too=not folders)


def list_committed_quote_folders(spark: SparkSession, path: str) -> list[str]:
    """The quotes in force of an output folder, oldest first. Any other path has none."""
    versions = Versions(spark, path)
    folders = [f"{version.path}/quotes" for version in versions.in_force("quotes")]
    if not folders and versions.next_number():
        raise FileNotFoundError(
            f"{path} is an output folder, but holds no finished quotes."
        )
    return folders


def select_accepted_quotes(parsed_df: DataFrame) -> DataFrame:
    return filter_accepted(parsed_df).select(*QUOTE_FILE_SCHEMA.names)


def select_rejected_quote_lines(parsed_df: DataFrame) -> DataFrame:
    return rejected(parsed_df, "empty")


def project_returns(parsed_df: DataFrame) -> DataFrame:
    """Project accepted lines to the three columns risk jobs need. The others are never parsed."""
    return filter_accepted(parsed_df).select("trade_date", "symbol", "pct_change")


def is_writable_symbol(symbol: Column) -> Column:
    """Check that a symbol round-trips. The format has no quoting, and readers trim spaces."""
    return coalesce(symbol.rlike(r"\A(?! )[^,\r\n\x00]+(?<! )\z"), lit(False))


def quarantine_unwritable_quotes(quotes: DataFrame, folder: str) -> DataFrame:
    """Return quotes with writable symbols and quarantine the rest in a new Parquet directory."""
    is_writable = is_writable_symbol(col("symbol"))
    if not quotes.filter(~is_writable).isEmpty():
        writer_with_success_marker(quotes.filter(~is_writable)).parquet(folder)
    return quotes.filter(is_writable)


def write_quotes(quotes: DataFrame, folder: str) -> None:
    """Write CSV files with headers to a new directory, partitioned by ticker and sorted by date.

    The write fails on any symbol the format cannot represent. Adaptive query execution splits
    skewed tickers across multiple tasks and files.
    """
    symbol = col("symbol")
    symbol_error = raise_error(
        format_string("A quote file cannot hold the symbol '%s'.", symbol)
    )
    partitioned_df = (
        quotes.select(*QUOTE_FILE_SCHEMA.names)
        .withColumn(
            "ticker", when(is_writable_symbol(symbol), symbol).otherwise(symbol_error)
        )
        .hint("rebalance", estimate_task_count(quotes.sparkSession), "ticker")
        .sortWithinPartitions("ticker", "trade_date")
        .toDF(*QUOTE_HEADER.split(","), "ticker")
    )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    # File creation dominates the write cost, so avoid coalescing even small partitions.
    coalesce_settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    with preferring(quotes.sparkSession, coalesce_settings):
        if mounted_path := new_mounted_path(quotes.sparkSession, folder):
            options = {"quote": "", **dict.fromkeys(whitespace_options, "false")}
            csv_line = to_csv(struct(*QUOTE_HEADER.split(",")), options).alias(
                "line_text"
            )
            write_lines(
                partitioned_df.select("ticker", csv_line),
                mounted_path,
                "ticker",
                QUOTE_HEADER,
            )
        else:
            writer_with_success_marker(partitioned_df).partitionBy("ticker").csv(
                folder, header=True, quote="", **whitespace_options
            )


def read_written_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_quotes`, failing fast on malformed lines."""
    folders = list_committed_quote_folders(spark, folder)
    reader = spark.read.options(
        header=True, quote="", mode="FAILFAST", recursiveFileLookup=True
    )
    with limit_listing_parallelism(spark):
        quotes = reader.csv(folders or [folder], QUOTE_FILE_SCHEMA).select(
            "*", "_metadata.file_path"
        )
    return _filter_latest_ticker_versions(quotes, folders).select(
        *QUOTE_FILE_SCHEMA.names
    )


def find_superseded_files(files: DataFrame) -> DataFrame:
    """Those of some ``file_path`` in output folders whose ticker a later version has as well."""
    path_pattern = r"(.*)/v([0-9]{8})[^/]*/quotes/(ticker=[^/]*)/[^/]*\z"
    output_dir, version, ticker = (
        regexp_extract("file_path", path_pattern, group) for group in (1, 2, 3)
    )
    latest_version = F.max(version).over(Window.partitionBy(output_dir, ticker))
    versioned_files = files.filter(col("file_path").rlike(path_pattern))
    return (
        versioned_files.withColumn("is_old", version < latest_version)
        .filter("is_old")
        .select("file_path")
    )


def _filter_latest_ticker_versions(rows: DataFrame, folders: list[str]) -> DataFrame:
    if len(folders) < 2:
        return rows
    file_path = col("file_path")
    path_columns = {
        "ticker": extract_folder_name(file_path, 1),
        "version": extract_version(file_path, 3),
    }
    return filter_latest_version(rows.withColumns(path_columns), ["ticker"]).drop(
        "ticker"
    )
