"""Base class and helpers for streaming jobs: checkpoints, output tables and idempotent batches."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    pmod,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from riskloom.session import (
    SHUFFLE_PARTITIONS_SETTING,
    preferring,
    get_shuffle_partitions,
)
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.text_files import limit_listing_parallelism
from riskloom.workspace import checkpoint

# State is never evicted, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs that incrementally update ``table`` under ``folder``.

    Jobs set no watermark because corrections can arrive days late and must not be dropped. All
    writes are upserts, so retrying a micro-batch after a failure is idempotent.
    """

    table: KeyedTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into the rows that each micro-batch inserts or updates."""

    def publish(self, changes: DataFrame) -> None:
        """Apply one micro-batch of changes to the job's tables.

        ``changes`` includes a ``batch_id`` column. Start joins from a table rather than from
        ``changes``, because a stateful stream's session has adaptive query execution disabled.
        """
        self.table.upsert(changes)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``) or until caught up."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Checkpoint the batch so its state is committed exactly once, however often it is read.
            self.publish(checkpoint(batch_df).withColumn("batch_id", lit(batch_id)))

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        settings = {
            **_STATE_STORE_SETTINGS,
            SHUFFLE_PARTITIONS_SETTING: str(get_shuffle_partitions(self.spark)),
        }
        with preferring(self.spark, settings), limit_listing_parallelism(self.spark):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the table."""
        self.start(stream).awaitTermination()
        return self.table.read()


def hash_bucket(key: str, n_buckets: int = 32) -> Column:
    """Return a hash partitioning expression for tables that are looked up by ``key``."""
    return pmod(xxhash64(key), n_buckets)


def date_range_predicate(changes: DataFrame) -> Column:
    """Build a filter on the batch's ``trade_date`` range so scans can skip most of a table's files."""
    epoch_day = unix_date("trade_date")
    bounds = changes.agg(F.min(epoch_day), F.max(epoch_day)).collect()[0]
    return col("trade_date").between(
        *(date_from_unix_date(lit(bound)) for bound in bounds)
    )
