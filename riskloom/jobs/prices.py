"""Incrementally update stored prices and returns from the price feed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from riskloom.functions.numeric import is_positive
from riskloom.operators.returns import (
    SYMBOL_DATE_KEYS,
    UPDATE_ORDER,
    daily_returns,
    get_latest_updates,
    deduplicate_prices,
    get_stored_closes,
)
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import BAR_COLUMNS, TABLE_SCHEMAS
from riskloom.workspace import checkpoint

_PRICE_UPDATES_TABLE = TABLE_SCHEMAS["price_updates"]


class PriceStore:
    """Price table with one bar per symbol and date, plus a quarantine table for invalid updates.

    Each row records the update that wrote it, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = StructType(
            [
                _PRICE_UPDATES_TABLE[name]
                for name in (*SYMBOL_DATE_KEYS, *BAR_COLUMNS, *UPDATE_ORDER)
            ]
        )
        self._bars = KeyedTable(spark, f"{folder}/prices", schema, SYMBOL_DATE_KEYS)
        self._invalid = KeyedTable(
            spark, f"{folder}/invalid_updates", _PRICE_UPDATES_TABLE, ["update_id"]
        )

    def start_from(self, prices: DataFrame) -> None:
        """Initialize the store with deduplicated ``prices``. No-op if the store already exists."""
        if not self._bars.exists():
            null_version_cols = dict.fromkeys(UPDATE_ORDER, lit(None))
            self._bars.upsert(deduplicate_prices(prices).withColumns(null_version_cols))

    def merge(self, updates: DataFrame) -> None:
        """Upsert updates newer than the stored row for their key, and quarantine invalid ones."""
        is_valid = coalesce(is_positive(col("close_price")), lit(False))
        self._invalid.upsert(updates.filter(~is_valid).distinct())
        stored_df = self._bars.read().filter(col("update_id").isNotNull())
        row_versions_df = stored_df.select(
            *SYMBOL_DATE_KEYS, struct(*UPDATE_ORDER).alias("stamp")
        )
        is_newer = col("stamp").isNull() | (struct(*UPDATE_ORDER) > col("stamp"))
        candidates_df = get_latest_updates(updates).join(
            row_versions_df, list(SYMBOL_DATE_KEYS), "left"
        )
        self._bars.upsert(candidates_df.filter(is_newer))

    def prices(self) -> DataFrame:
        return self._bars.read().drop("quoted_at")

    def invalid_updates(self) -> DataFrame:
        return self._invalid.read()


def upsert_prices(
    prices: DataFrame, updates: DataFrame, output: str, n_batches: int = 3
) -> DataFrame:
    """Merge ``updates`` into the :class:`PriceStore` at ``output`` in arrival order."""
    store = PriceStore(prices.sparkSession, output)
    store.start_from(prices)
    for batch in split_by_arrival_time(updates, n_batches):
        store.merge(batch)
    return store.prices()


def split_by_arrival_time(updates: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split ``updates`` into at most ``n_batches`` equal-width ranges of arrival time.

    The range filters allow data skipping during scans.
    """
    arrival_micros = unix_micros("received_at")
    min_micros, max_micros = updates.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).collect()[0]
    if min_micros is None:
        return
    interval = (max_micros - min_micros) // n_batches + 1
    for start in range(min_micros, max_micros + 1, interval):
        bounds = (
            timestamp_micros(lit(micros)) for micros in (start, start + interval - 1)
        )
        yield updates.filter(col("received_at").between(*bounds))


def get_returns_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that :func:`refresh_returns` maintains under ``output``."""
    schema = "symbol string, trade_date date, pct_change double"
    return KeyedTable(spark, f"{output}/returns", schema, SYMBOL_DATE_KEYS)


def refresh_returns(
    prices: DataFrame, updates: DataFrame, output: str, tolerance_pct: float = 1e-9
) -> DataFrame:
    """Refresh the stored returns from the full update feed to date, and return the changed rows.

    A new table is initialized with the returns of ``prices``. Only symbols with updates are
    recomputed, and only returns that are new or differ by more than ``tolerance_pct`` are written.
    """
    join_keys = list(SYMBOL_DATE_KEYS)
    table = get_returns_table(prices.sparkSession, output)
    old_closes = get_stored_closes(prices)
    if not table.exists():
        table.upsert(daily_returns(old_closes))

    updated_closes = checkpoint(
        get_latest_updates(updates, ["close_price"]).drop(*UPDATE_ORDER)
    )
    unchanged_closes = old_closes.join(updated_closes, "symbol", "left_semi").join(
        updated_closes, join_keys, "left_anti"
    )
    old_return = col("old_pct_change")
    new_return = col("pct_change")
    changes = checkpoint(
        daily_returns(unchanged_closes.unionByName(updated_closes))
        .join(
            table.read().withColumnRenamed("pct_change", "old_pct_change"),
            join_keys,
            "left",
        )
        .filter(old_return.isNull() | (F.abs(new_return - old_return) > tolerance_pct))
        .withColumn(
            "change_type", when(old_return.isNull(), "insert").otherwise("update")
        )
        .select(*join_keys, "change_type", old_return, new_return)
    )
    if not changes.isEmpty():
        table.upsert(changes)
    return changes.withColumnRenamed("pct_change", "new_pct_change")
