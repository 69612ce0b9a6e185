"""Streaming jobs that consume daily quotes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, month, year

from riskloom.functions.numeric import is_losing, to_basis_points
from riskloom.functions.quantiles import LIKELY, nearest_rank_percentile, collect_sorted
from riskloom.operators.allocation import compute_held_weights
from riskloom.operators.book import Book
from riskloom.operators.outcomes import with_outcome_values
from riskloom.operators.resampling import portfolio_risk
from riskloom.operators.returns import (
    SYMBOL_DATE_KEYS,
    build_market_history,
    symbol_returns,
)
from riskloom.operators.scenarios import portfolio_daily_returns
from riskloom.operators.skew import join_lookup, semi_join
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.lines import clear_accepted_text
from riskloom.sources.quote_files import (
    list_committed_quote_folders,
    parse_quote_lines,
    project_returns,
    select_rejected_quote_lines,
    scan_quotes,
)
from riskloom.sources.schemas import BAR_COLUMNS, REJECTED_LINES_SCHEMA
from riskloom.sources.text_files import (
    HiddenFiles,
    limit_listing_parallelism,
    coalesce_small_files,
    stream_lines,
)
from riskloom.streaming.job import StreamJob, hash_bucket, date_range_predicate
from riskloom.workspace import checkpoint


class QuoteIngestJob(StreamJob):
    """Ingests quote files into a returns table, deduplicating redelivered quotes.

    Each micro-batch is anti-joined against the table, filtered to the batch's date range, so the
    stream needs no state that would grow with the history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "trade_date date, symbol string, pct_change double"
        self.table = KeyedTable(spark, f"{folder}/returns", schema)
        quarantine_path = f"{folder}/rejected_quotes"
        self.rejected = KeyedTable(
            spark, quarantine_path, REJECTED_LINES_SCHEMA, ["file_path"]
        )
        self._followed, self._hidden_listing = [], []

    def follow(self, quote_folder: str, interval: str | None = None) -> None:
        """Ingest a directory's files, triggering every ``interval`` or only until caught up.

        Hidden files, which Spark skips, are checked at startup and on each micro-batch. A job's
        output directory also contains superseded and uncommitted versions that a stream cannot
        distinguish, so its current quotes are loaded once and ``interval`` is not supported.
        """
        if list_committed_quote_folders(self.spark, quote_folder):
            if interval:
                raise ValueError(
                    f"{quote_folder} is an output folder; drop the interval."
                )
            self._store(
                checkpoint(_drop_unused_fields(scan_quotes(self.spark, quote_folder)))
            )
        else:
            self._followed = [quote_folder]
            self._store_hidden_files()
            # Micro-batches list files using this session's config, not the stream's cloned session.
            with limit_listing_parallelism(self.spark), coalesce_small_files(
                self.spark
            ):
                self.start(
                    stream_lines(self.spark, quote_folder), interval
                ).awaitTermination()

    def changes(self, stream: DataFrame) -> DataFrame:
        return _drop_unused_fields(parse_quote_lines(stream))

    def publish(self, changes: DataFrame) -> None:
        self._store(changes)
        self._store_hidden_files()

    def _store(self, parsed_df: DataFrame) -> None:
        self.rejected.upsert(select_rejected_quote_lines(parsed_df))
        quotes = project_returns(parsed_df)
        existing = self.table.read().filter(date_range_predicate(quotes))
        self.table.upsert(quotes.distinct().join(existing, quotes.columns, "left_anti"))

    def _store_hidden_files(self) -> None:
        hidden_files = HiddenFiles(self.spark, self._followed)
        if hidden_files and hidden_files.listing() != self._hidden_listing:
            self._store(checkpoint(self.changes(hidden_files.lines())))
            self._hidden_listing = hidden_files.listing()


def ingest_quote_files(
    spark: SparkSession, quote_folder: str, output_folder: str
) -> DataFrame:
    """Ingest the quote files that have arrived since the last run, and return the returns table."""
    job = QuoteIngestJob(spark, output_folder)
    job.follow(quote_folder)
    return job.table.read()


def _drop_unused_fields(parsed_df: DataFrame) -> DataFrame:
    return clear_accepted_text(parsed_df).drop(*BAR_COLUMNS)


class _ReturnsJob(StreamJob):
    """Base class for jobs that sum returns per symbol and date and recompute affected results."""

    def __init__(self, spark: SparkSession, folder: str, partition: Column):
        super().__init__(spark, folder)
        schema = "symbol string, trade_date date, return_pct double, n_rows long"
        self.returns = KeyedTable(
            spark, f"{folder}/returns", schema, SYMBOL_DATE_KEYS, partition=partition
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return symbol_returns(stream)


class SymbolClassificationJob(_ReturnsJob):
    """Maintains each symbol's median daily return and its classification as a loser or gainer."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, hash_bucket("symbol"))
        schema = "symbol string, n_dates long, last_date date, median_bp long, is_loser boolean"
        self.table = KeyedTable(spark, f"{folder}/standings", schema, ["symbol"])

    def publish(self, changes: DataFrame) -> None:
        self.returns.upsert(changes)
        median_return = nearest_rank_percentile(collect_sorted("return_pct"), LIKELY)
        classifications = (
            semi_join(self.returns.read_near(changes), changes, "symbol")
            .groupBy("symbol")
            .agg(
                count("*").alias("n_dates"),
                F.max("trade_date").alias("last_date"),
                to_basis_points(median_return).alias("median_bp"),
            )
            .withColumn("is_loser", is_losing(col("median_bp")))
        )
        self.table.upsert(classifications)


class PortfolioRiskJob(_ReturnsJob):
    """Maintains the worst-case, most likely and best-case value of each portfolio with holdings.

    Daily portfolio returns are persisted, so a micro-batch recomputes only its own dates. Quotes
    are append-only, so a complete date stays complete and no rows need to be retracted. The
    portfolios and their lots must not change between runs.
    """

    def __init__(self, portfolios: DataFrame, holdings: DataFrame, folder: str):
        month_partition = 12 * year("trade_date") + month("trade_date")
        super().__init__(portfolios.sparkSession, folder, month_partition)
        self.positions = checkpoint(compute_held_weights(portfolios, holdings))
        self.quoted = KeyedTable(
            self.spark, f"{folder}/symbols", "symbol string", ["symbol"]
        )
        self.days = KeyedTable(
            self.spark,
            f"{folder}/days",
            "portfolio_id long, trade_date date, total_amount long, change_bp long",
            ["portfolio_id", "trade_date"],
            partition=hash_bucket("portfolio_id"),
        )
        self.table = KeyedTable(
            self.spark,
            f"{folder}/outcomes",
            "portfolio_id long, n_dates long, worst_value long, likely_value long, best_value long",
            ["portfolio_id"],
        )

    def publish(self, changes: DataFrame) -> None:
        self.returns.upsert(changes)
        self.quoted.upsert(changes.select("symbol").distinct())
        repriced_positions = semi_join(self.positions, changes, "symbol")
        affected_positions = semi_join(
            self.positions, repriced_positions, "portfolio_id"
        )
        # Safe to broadcast: the number of distinct dates is bounded by the calendar.
        batch_dates = broadcast(changes.select("trade_date").distinct())
        returns = self.returns.read_near(changes).join(
            batch_dates, "trade_date", "left_semi"
        )
        book = Book.of(affected_positions, build_market_history(returns))
        self.days.upsert(portfolio_daily_returns(book))

        # Duplicates can make a date look complete even if a held symbol has never been quoted.
        unquoted_positions = join_lookup(
            book.positions, self.quoted.read(), ["symbol"], "left_anti"
        )
        fully_quoted_ids = book.positions.select("portfolio_id").subtract(
            unquoted_positions.select("portfolio_id")
        )
        daily_returns = self.days.read_near(book.positions).join(
            fully_quoted_ids, "portfolio_id", "left_semi"
        )
        risk = portfolio_risk(
            daily_returns, trials=None, keys=["portfolio_id", "total_amount"]
        )
        self.table.upsert(with_outcome_values(risk))
