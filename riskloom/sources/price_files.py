"""Read raw price files: one seven-column CSV per ticker, named ``TICKER.csv``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from riskloom.sources.lines import parse_lines
from riskloom.sources.schemas import PRICE_FILE_SCHEMA
from riskloom.sources.text_files import TextFiles


def tag_symbol(lines: DataFrame) -> DataFrame:
    """Add a ``symbol`` column derived from each line's file name."""
    return lines.withColumn("symbol", regexp_replace("file_name", r"\.csv\z", ""))


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Add ``symbol``, typed columns and ``status``. A valid date and a finite close are required."""
    tagged_df = tag_symbol(lines)
    return parse_lines(
        tagged_df, PRICE_FILE_SCHEMA, trade_date="bad_date", close_price="bad_close"
    )


def scan_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse all price files under ``path`` in a single scan."""
    return parse_price_lines(TextFiles(spark, [path]).lines())
