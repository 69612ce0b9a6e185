"""Readers for the input tables in a data directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from riskloom.functions.text import ticker_symbols
from riskloom.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_portfolios(spark: SparkSession, path: str) -> DataFrame:
    """Read portfolio definitions from a Parquet table or a ``.csv`` file with a header."""
    reader = spark.read.schema(TABLE_SCHEMAS["portfolios"])
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    return reader.parquet(path)


def create_single_portfolio(
    spark: SparkSession, total_amount: int, ticker_list: str
) -> DataFrame:
    """Create a single-row portfolios DataFrame with ``portfolio_id`` 1."""
    tickers = lit(ticker_list)
    n_symbols = size(ticker_symbols(tickers))
    portfolio_df = spark.range(1, 2).select("id", lit(total_amount), n_symbols, tickers)
    return portfolio_df.toDF(*TABLE_SCHEMAS["portfolios"].names).to(
        TABLE_SCHEMAS["portfolios"]
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    # The file stream source rejects a single-file path, but accepts a glob that matches either a
    # file or a directory.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(pattern)
