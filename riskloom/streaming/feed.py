"""Streaming jobs that consume the live price feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from riskloom.functions.numeric import is_positive, percent_change
from riskloom.functions.quantiles import WORST, nearest_rank_percentile, collect_sorted
from riskloom.operators.allocation import net_positions
from riskloom.operators.book import Book
from riskloom.operators.returns import (
    SYMBOL_DATE_KEYS,
    build_market_history,
    get_latest_updates,
    symbol_returns,
    with_returns,
)
from riskloom.operators.skew import join_lookup, semi_join
from riskloom.sources.keyed_table import KeyedTable
from riskloom.streaming.job import StreamJob, hash_bucket, date_range_predicate
from riskloom.workspace import checkpoint

_MICROS_PER_HOUR = 3_600_000_000


class DailyReturnsJob(StreamJob):
    """Maintains daily closes and returns per symbol. A correction also updates the next return."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark,
            f"{folder}/closes",
            "symbol string, trade_date date, close_price double, update_id long, pct_change double",
            SYMBOL_DATE_KEYS,
            partition=hash_bucket("symbol"),
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return get_latest_updates(stream, ["close_price"]).drop("quoted_at")

    def publish(self, changes: DataFrame) -> None:
        columns = self.table.schema.names
        existing = semi_join(self.table.read_near(changes), changes, "symbol").select(
            *columns
        )
        unchanged = existing.drop("pct_change").join(
            changes, list(SYMBOL_DATE_KEYS), "left_anti"
        )
        closes = unchanged.unionByName(changes.select(*unchanged.columns))
        recomputed = with_returns(closes).select(*columns)
        self.table.upsert(recomputed.subtract(existing))


class PortfolioPnlJob(StreamJob):
    """Maintains each portfolio's intraday P&L, measured from each day's open."""

    def __init__(self, holdings: DataFrame, folder: str):
        super().__init__(holdings.sparkSession, folder)
        positions = net_positions(holdings).drop("n_lots")
        symbol_counts = positions.groupBy("portfolio_id").agg(
            count("amount").alias("n_symbols")
        )
        self.positions = checkpoint(
            join_lookup(positions, symbol_counts, ["portfolio_id"])
        )
        returns_schema = "symbol string, trade_date date, return_pct double"
        self.moves = KeyedTable(
            self.spark, f"{folder}/moves", returns_schema, SYMBOL_DATE_KEYS
        )
        pnl_schema = "portfolio_id long, trade_date date, n_priced long, n_unpriced long, pnl double"
        self.table = KeyedTable(
            self.spark, f"{folder}/pnl", pnl_schema, ["portfolio_id", "trade_date"]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return get_latest_updates(_with_intraday_return(stream), ["return_pct"])

    def publish(self, changes: DataFrame) -> None:
        self.moves.upsert(changes)
        repriced_positions = semi_join(self.positions, changes, "symbol")
        affected_positions = semi_join(
            self.positions, repriced_positions, "portfolio_id"
        )
        # Safe to broadcast: the number of distinct dates is bounded by the calendar.
        batch_dates = broadcast(changes.select("trade_date").distinct())
        returns_in_range = self.moves.read().filter(date_range_predicate(changes))
        returns = returns_in_range.join(batch_dates, "trade_date", "left_semi")
        book = Book.of(
            affected_positions,
            build_market_history(returns.withColumn("n_rows", lit(1))),
        )
        daily_pnl = book.sum_by_date(pnl=col("amount") * col("return_pct") / 100)
        count_columns = {
            "n_priced": col("n_rows"),
            "n_unpriced": col("n_symbols") - col("n_rows"),
        }
        self.table.upsert(daily_pnl.withColumns(count_columns))


class LossAlertsJob(StreamJob):
    """Emits one alert per symbol and day when its return falls below the historical worst case."""

    def __init__(self, quotes: DataFrame, folder: str):
        super().__init__(quotes.sparkSession, folder)
        loss_limit = nearest_rank_percentile(collect_sorted("return_pct"), WORST).alias(
            "limit_pct"
        )
        self.limits = checkpoint(
            symbol_returns(quotes).groupBy("symbol").agg(loss_limit)
        )
        self.breaches = KeyedTable(
            self.spark,
            f"{folder}/breaches",
            "update_id long, symbol string, trade_date date, quoted_at timestamp,"
            " return_pct double, limit_pct double",
            ["update_id"],
        )
        self.table = KeyedTable(
            self.spark,
            f"{folder}/alerts",
            "symbol string, trade_date date, limit_pct double, first_at timestamp, n_updates long,"
            " worst_pct double",
            SYMBOL_DATE_KEYS,
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return _with_intraday_return(stream).select(
            "update_id", *SYMBOL_DATE_KEYS, "quoted_at", "return_pct"
        )

    def publish(self, changes: DataFrame) -> None:
        # Join here because adaptive query execution cannot split skewed symbols in the stream.
        breaches = join_lookup(changes, self.limits, ["symbol"]).filter(
            "return_pct < limit_pct"
        )
        breaches = checkpoint(breaches.distinct())
        self.breaches.upsert(breaches)
        alerts = (
            semi_join(
                self.breaches.read().filter(date_range_predicate(breaches)),
                breaches,
                *SYMBOL_DATE_KEYS,
            )
            .groupBy(*SYMBOL_DATE_KEYS)
            .agg(
                F.max("limit_pct").alias("limit_pct"),
                F.min("quoted_at").alias("first_at"),
                count("*").alias("n_updates"),
                F.min("return_pct").alias("worst_pct"),
            )
        )
        self.table.upsert(alerts)


class FeedHealthJob(StreamJob):
    """Maintains counts of late, duplicate and invalid updates per symbol and UTC hour.

    The stream is stateless. Each micro-batch upserts its deliveries into a table partitioned by
    hour, and the affected hours are re-aggregated from that table.
    """

    def __init__(self, spark: SparkSession, folder: str, late_after_seconds: int = 60):
        super().__init__(spark, folder)
        self.late_after_seconds = late_after_seconds
        self.deliveries = KeyedTable(
            spark,
            f"{folder}/deliveries",
            "batch_id long, update_id long, symbol string, hour_start timestamp, delay_us long,"
            " usable boolean, n_rows long",
            ["batch_id", "update_id", "hour_start"],
            partition=floor(unix_micros("hour_start") / _MICROS_PER_HOUR),
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/health",
            "symbol string, hour_start timestamp, n_rows long, n_updates long, n_late long,"
            " n_invalid long, max_delay_us long",
            ["symbol", "hour_start"],
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        quoted_at_us = unix_micros("quoted_at")
        return stream.select(
            "update_id",
            "symbol",
            timestamp_micros(quoted_at_us - pmod(quoted_at_us, _MICROS_PER_HOUR)).alias(
                "hour_start"
            ),
            (unix_micros("received_at") - quoted_at_us).alias("delay_us"),
            coalesce(is_positive(col("close_price")), lit(False)).alias("usable"),
        )

    def publish(self, changes: DataFrame) -> None:
        self.deliveries.upsert(
            changes.groupBy(*changes.columns).agg(count("*").alias("n_rows"))
        )
        keys = self.table.keys
        distinct_updates = (
            semi_join(self.deliveries.read_near(changes), changes, *keys)
            .groupBy(*keys, "update_id", "delay_us", "usable")
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        health_metrics = distinct_updates.groupBy(*keys).agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_updates"),
            count_if(col("delay_us") > self.late_after_seconds * 1_000_000).alias(
                "n_late"
            ),
            count_if(~col("usable")).alias("n_invalid"),
            F.max("delay_us").alias("max_delay_us"),
        )
        self.table.upsert(health_metrics)


def _with_intraday_return(updates: DataFrame) -> DataFrame:
    """Keep updates with valid open and close prices and add the open-to-close ``return_pct``."""
    open_price = col("open_price")
    close_price = col("close_price")
    valid_updates = updates.filter(is_positive(open_price) & is_positive(close_price))
    return valid_updates.withColumn(
        "return_pct", percent_change(close_price, open_price)
    )
