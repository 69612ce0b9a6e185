"""Merge-on-read upserts on plain Parquet. Each upsert writes a delta as a new table version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from riskloom.operators.skew import join_lookup
from riskloom.session import get_shuffle_partitions
from riskloom.sources.text_files import limit_listing_parallelism
from riskloom.sources.versions import (
    Version,
    Versions,
    filter_latest_version,
    extract_version,
    writer_with_success_marker,
)

# Limit each table partition to one writer per this many shuffle tasks, to bound its file count.
_TASKS_PER_WRITER = 8


class KeyedTable:
    """A versioned table in which each upsert replaces all rows for the keys it contains.

    Upserts are therefore idempotent. Without ``keys``, the table is append-only.

    ``partition`` is a low-cardinality integer expression over the key columns, such as a bucket or
    a month. Each value gets a subdirectory, which :meth:`read_near` uses for partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        fold_every: int = 8,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.versions = Versions(spark, table_dir)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.fold_every = fold_every
        self.partition = partition

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def read(self) -> DataFrame:
        return self._read(self.versions.in_force())

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to."""
        partition_values = {
            value for (value,) in df.select(self.partition).distinct().collect()
        }
        return self._read(self.versions.in_force(), partition_values)

    def upsert(self, df: DataFrame) -> None:
        """Write ``df`` as the next version, with periodic tiered compaction.

        By default, every 8th version compacts the previous 7, every 64th the previous 63, and so on.
        This limits the directories to read without rewriting the base version, usually the largest.
        """
        df = df.select(*self.schema.names).to(self.schema)
        next_version, compaction_span = self.versions.next_number(), 1
        while next_version and next_version % (compaction_span * self.fold_every) == 0:
            compaction_span *= self.fold_every
        to_compact = [
            version
            for version in self.versions.in_force()
            if version.number > next_version - compaction_span
        ]
        if to_compact:
            df = self._overlay(self._read(to_compact), df)
        path = self.versions.new(to_compact[0].since if to_compact else None)
        if self.partition is None:
            writer_with_success_marker(df).parquet(path)
        else:
            n_writers = max(get_shuffle_partitions(self.spark) // _TASKS_PER_WRITER, 1)
            salt = pmod(xxhash64(*self.keys), n_writers)
            df = df.withColumn("part", self.partition).repartition("part", salt)
            writer_with_success_marker(df).partitionBy("part").parquet(path)

    def _read(
        self, versions: Sequence[Version], partition_values: set[int] | None = None
    ) -> DataFrame:
        if not self.keys or len(versions) < 2:
            return self._scan(versions, partition_values).drop("version")
        base_version, *delta_versions = versions
        updates_df = self._scan(delta_versions, partition_values)
        if len(delta_versions) > 1:
            updates_df = filter_latest_version(updates_df, self.keys)
        return self._overlay(
            self._scan([base_version], partition_values).drop("version"),
            updates_df.drop("version"),
        )

    def _scan(
        self, versions: Sequence[Version], partition_values: set[int] | None
    ) -> DataFrame:
        """Read the stored rows without merging, and add each row's ``version`` number."""
        paths = [version.path for version in versions]
        if partition_values is not None:
            pattern = "part={" + ",".join(map(str, partition_values)) + "}"
            paths = [
                partition_dir
                for path in paths
                for partition_dir in self.versions.find(path, pattern)
            ]
        if not paths:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return (
                self.spark.range(1)
                .select(*null_columns, lit(0).alias("version"))
                .limit(0)
            )
        with limit_listing_parallelism(self.spark):
            df = self.spark.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            )
        levels_up = 1 if self.partition is None else 2
        return df.withColumn(
            "version", extract_version(col("_metadata.file_path"), levels_up)
        )

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        if self.keys:
            base_df = join_lookup(
                base_df,
                updates_df.select(*self.keys).distinct(),
                self.keys,
                "left_anti",
            )
        return base_df.unionByName(updates_df).select(*self.schema.names)
