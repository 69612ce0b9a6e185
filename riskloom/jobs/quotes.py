"""Jobs that prepare, load and export quote files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import StructType

from riskloom.operators.returns import (
    quotes_from_prices,
    filter_valid_quotes,
    filter_date_range,
)
from riskloom.operators.skew import semi_join
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.lines import filter_accepted, rejected, clear_accepted_text
from riskloom.sources.price_files import scan_prices
from riskloom.sources.quote_files import (
    is_writable_symbol,
    list_quote_files,
    parse_quote_lines,
    read_written_quotes,
    select_rejected_quote_lines,
    quarantine_unwritable_quotes,
    find_superseded_files,
    write_quotes,
)
from riskloom.sources.schemas import (
    FILE_METADATA_SCHEMA,
    QUOTE_FILE_SCHEMA,
    REJECTED_LINES_SCHEMA,
)
from riskloom.sources.text_files import coalesce_small_files
from riskloom.sources.versions import Versions, writer_with_success_marker
from riskloom.workspace import checkpoint


class RejectedLinesError(ValueError):
    """Raised when a load in strict mode encounters invalid lines."""


def prepare_quotes(
    spark: SparkSession,
    price_folder: str,
    output: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Convert a directory of raw price files into quote files with symbol and daily percent change.

    Prices are filtered to the range ``start`` to ``end`` before returns are computed. Writes
    invalid lines to ``rejected_prices`` and then writes ``quotes``, in a new version of ``output``
    that supersedes all earlier ones. Returns the quotes read back from the written files.
    """
    is_unwritable = (col("status") == "accepted") & ~is_writable_symbol(col("symbol"))
    status = when(is_unwritable, "bad_symbol").otherwise(col("status"))
    lines = scan_prices(spark, price_folder).withColumn("status", status)
    with coalesce_small_files(spark):
        parsed_df = checkpoint(clear_accepted_text(lines))
    version = Versions(spark, output).new(since=0)
    writer_with_success_marker(rejected(parsed_df)).parquet(
        f"{version}/rejected_prices"
    )
    prices = filter_date_range(filter_accepted(parsed_df), start, end)
    write_quotes(quotes_from_prices(prices), f"{version}/quotes")
    return read_written_quotes(spark, output)


def export_quote_files(quotes: DataFrame, output: str) -> DataFrame:
    """Write valid quotes as per-ticker files under ``output`` and return per-ticker statistics.

    Only the files for tickers in ``quotes`` are replaced, so a single ticker can be re-exported.
    Quotes whose symbol the file format cannot represent are quarantined in ``unwritable_quotes``.
    """
    spark = quotes.sparkSession
    version = Versions(spark, output).new()
    writable_df = quarantine_unwritable_quotes(
        filter_valid_quotes(quotes), f"{version}/unwritable_quotes"
    )
    write_quotes(writable_df, f"{version}/quotes")
    written_df = read_written_quotes(spark, output)
    summary = written_df.groupBy("symbol").agg(
        count("*").alias("n_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.min("pct_change").alias("min_pct"),
        F.max("pct_change").alias("max_pct"),
        count_if(col("volume").isNull()).alias("n_null_volume"),
    )
    with coalesce_small_files(spark):
        return checkpoint(summary)


class QuoteStore:
    """Quote table loaded incrementally from files, plus a quarantine table for rejected lines.

    Previously loaded files are skipped. A file whose size or modification time has changed is
    reloaded, replacing its previous quotes and rejected lines even if it now has none. When loading
    from a job's output directory, a ticker's files also supersede its files from earlier versions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        quotes_schema = StructType(list(QUOTE_FILE_SCHEMA)).add("file_path", "string")
        key_cols = ["file_path"]
        self._quotes = KeyedTable(spark, f"{folder}/quotes", quotes_schema, key_cols)
        self._rejected = KeyedTable(
            spark, f"{folder}/rejected_quotes", REJECTED_LINES_SCHEMA, key_cols
        )
        self._files = KeyedTable(
            spark, f"{folder}/loaded_files", FILE_METADATA_SCHEMA, key_cols
        )

    def load(self, path: str, strict: bool = False) -> None:
        """Load a quote file, directory or glob. If ``strict``, any rejected line fails the load."""
        files = list_quote_files(self.spark, path)
        loaded_files = self._files.read()
        changed_files = checkpoint(files.stamps().subtract(loaded_files))
        known_files = changed_files.select("file_path").union(
            loaded_files.select("file_path")
        )
        superseded_files = find_superseded_files(known_files)
        # Upsert a null-filled tombstone per file to clear its old rows even if it has no new ones.
        tombstones = checkpoint(
            changed_files.select("file_path").union(superseded_files)
        )

        lines = semi_join(
            files.lines(),
            changed_files.join(superseded_files, "file_path", "anti"),
            "file_path",
        )
        lines = lines.select("file_path", "file_name", "line_text")
        parsed_df = checkpoint(clear_accepted_text(parse_quote_lines(lines)))
        rejected_df = select_rejected_quote_lines(parsed_df)
        self._rejected.upsert(
            rejected_df.unionByName(tombstones, allowMissingColumns=True)
        )
        if strict and (n_rejected := rejected_df.count()):
            quarantine_dir = self._rejected.versions.folder
            raise RejectedLinesError(
                f"{n_rejected} lines were rejected; see {quarantine_dir}"
            )
        self._quotes.upsert(
            filter_accepted(parsed_df).unionByName(tombstones, allowMissingColumns=True)
        )
        self._files.upsert(changed_files)

    def quotes(self) -> DataFrame:
        return self._quotes.read().filter(col("symbol").isNotNull()).drop("file_path")

    def rejected_lines(self) -> DataFrame:
        return self._rejected.read().filter(col("reason").isNotNull())


def load_quote_files(
    spark: SparkSession, path: str, output: str, strict: bool = False
) -> DataFrame:
    """Load quote files into the :class:`QuoteStore` at ``output`` and return all its quotes."""
    store = QuoteStore(spark, output)
    store.load(path, strict)
    return store.quotes()
