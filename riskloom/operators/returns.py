"""Compute daily returns from prices and build per-symbol return histories from quotes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    max_by,
    product,
    struct,
    transform,
    trunc,
)

from riskloom.functions.numeric import (
    growth_factor,
    is_finite,
    is_positive,
    percent_change,
)
from riskloom.operators.series import SeriesTable, pack
from riskloom.sources.schemas import BAR_COLUMNS, QUOTE_FILE_SCHEMA

SYMBOL_DATE_KEYS = ("symbol", "trade_date")
# Sort order of feed updates for the same symbol and date; the greatest is the latest.
UPDATE_ORDER = ("quoted_at", "update_id")


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Uses an aggregate rather than a window, so rows are partially aggregated before the shuffle.
    """
    latest = F.max(struct(*order_by, *value_columns)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def deduplicate_prices(
    prices: DataFrame, value_columns: Sequence[str] = BAR_COLUMNS
) -> DataFrame:
    """Keep the most recently loaded price for each symbol and date, regardless of its values."""
    return get_latest_rows(prices, SYMBOL_DATE_KEYS, ["price_id"], value_columns).drop(
        "price_id"
    )


def get_latest_updates(
    updates: DataFrame, value_columns: Sequence[str] = BAR_COLUMNS
) -> DataFrame:
    """Return the latest feed update with a valid close for each symbol and date."""
    valid_updates = updates.filter(is_positive(col("close_price")))
    return get_latest_rows(valid_updates, SYMBOL_DATE_KEYS, UPDATE_ORDER, value_columns)


def with_returns(closes: DataFrame) -> DataFrame:
    """Add ``previous_close`` and ``pct_change`` to closes with one row per symbol and date."""
    previous_close = lag("close_price").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    return closes.withColumn("previous_close", previous_close).withColumn(
        "pct_change", percent_change(col("close_price"), col("previous_close"))
    )


def drop_first_observation(closes: DataFrame) -> DataFrame:
    """Drop each symbol's first row, which has no ``previous_close`` and so no return."""
    return closes.filter(col("previous_close").isNotNull())


def get_stored_closes(
    prices: DataFrame, close_column: str = "close_price"
) -> DataFrame:
    """Return the latest ``close_column`` per symbol and date as ``close_price``, where finite."""
    closes = deduplicate_prices(prices, [close_column]).withColumnRenamed(
        close_column, "close_price"
    )
    return closes.filter(is_finite(col("close_price")))


def daily_returns(closes: DataFrame) -> DataFrame:
    """Compute the percent change from each symbol's previous close. Gaps are not filled."""
    return drop_first_observation(with_returns(closes)).filter("previous_close != 0")


def quotes_from_prices(prices: DataFrame) -> DataFrame:
    """Convert price lines to quotes, keeping duplicate dates in file order.

    File order is ``block`` (a bounded chunk of a file), then ``position``. Files can be of any
    size, so row-level windows are partitioned by block and date, and only each partition's last
    close is carried forward to the next.
    """
    partition_keys = ["file_name", "trade_date", "file_path", "block"]
    previous_partition_close = lag("last_close").over(
        Window.partitionBy(partition_keys[0]).orderBy(*partition_keys[1:])
    )
    boundary_closes = (
        prices.groupBy(*partition_keys)
        .agg(max_by("close_price", "position").alias("last_close"))
        .select(*partition_keys, previous_partition_close.alias("opening_close"))
    )
    previous_row_close = lag("close_price").over(
        Window.partitionBy(*partition_keys).orderBy("position")
    )
    return (
        prices.join(boundary_closes, partition_keys)
        .withColumn("previous_close", coalesce(previous_row_close, "opening_close"))
        .transform(drop_first_observation)
        .filter("previous_close != 0")
        .withColumn(
            "pct_change", percent_change(col("close_price"), col("previous_close"))
        )
        .select(*QUOTE_FILE_SCHEMA.names)
    )


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a finite return. Duplicates are not removed."""
    return quotes.filter(is_finite(col("pct_change")))


def filter_date_range(df: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Keep rows with a ``trade_date`` from ``start`` to ``end`` inclusive. None means unbounded."""
    if start is not None:
        df = df.filter(col("trade_date") >= start)
    return df if end is None else df.filter(col("trade_date") <= end)


def preview(quotes: DataFrame, n_rows: int = 10) -> DataFrame:
    """Return the first ``n_rows`` valid quotes, ordered by date, symbol and return."""
    columns = ["trade_date", "symbol", "pct_change"]
    return filter_valid_quotes(quotes).select(*columns).orderBy(*columns).limit(n_rows)


def symbol_returns(quotes: DataFrame) -> DataFrame:
    """Aggregate valid quotes by symbol and date: ``return_pct`` is the sum of ``n_rows`` quotes."""
    return (
        filter_valid_quotes(quotes)
        .groupBy(*SYMBOL_DATE_KEYS)
        .agg(F.sum("pct_change").alias("return_pct"), count("*").alias("n_rows"))
    )


def clip_returns(returns: DataFrame, limit_pct: float = 20.0) -> DataFrame:
    """Clip returns so that a stock split or a bad price cannot dominate a fitted model."""
    clipped = least(greatest("return_pct", lit(-limit_pct)), lit(limit_pct))
    return returns.withColumn("return_pct", clipped)


def aggregate_monthly_returns(returns: DataFrame) -> DataFrame:
    """Compute the return count, positive return count and compound growth per symbol and month."""
    return returns.groupBy(
        "symbol", trunc("trade_date", "month").alias("month_start")
    ).agg(
        count("*").alias("n_dates"),
        count_if(col("return_pct") > 0).alias("n_up"),
        product(growth_factor(col("return_pct"))).alias("growth"),
    )


def build_market_history(
    returns: DataFrame, symbols: DataFrame | None = None
) -> SeriesTable:
    """Pack ``dates``, ``returns`` and quote ``counts`` per symbol, optionally only for ``symbols``.

    Spark pushes a small symbol filter down to the scan. A large one is joined in the same shuffle
    that packs the arrays.
    """
    if symbols is not None:
        returns = returns.join(
            symbols.select("symbol").distinct(), "symbol", "left_semi"
        )
    packed = pack(returns, ["symbol"], returns="return_pct", counts="n_rows")
    return SeriesTable.store(packed)


def index_by_day(packed: DataFrame, *extra_columns: str) -> SeriesTable:
    """Index packed returns by calendar day for :func:`get_return_on`, keeping ``extra_columns``.

    ``by_day`` has an entry for every calendar day from ``first_date`` on, null where the symbol has
    no return.
    """
    dates = col("dates")

    def pad_with_nulls(return_pct: Column, index: Column) -> Column:
        gap_days = datediff(dates[index], dates[greatest(index - 1, lit(0))]) - 1
        return array_append(
            array_repeat(lit(None).cast("double"), gap_days), return_pct
        )

    by_day = flatten(transform("returns", pad_with_nulls))
    indexed = packed.select(
        "symbol", *extra_columns, dates[0].alias("first_date"), by_day.alias("by_day")
    )
    return SeriesTable.store(indexed)


def get_return_on(day: Column, suffix: str = "") -> Column:
    """Look up the return on ``day`` in constant time, for a row joined to :func:`index_by_day`."""
    return get("by_day" + suffix, datediff(day, "first_date" + suffix))
