"""Daily series packed into arrays, one row per series.

A series has at most one value per date, so row size is bounded by the calendar regardless of the
number of symbols and portfolios. Joining packed rows shuffles one record per position, whereas the
long format would shuffle one per position and date.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DateType,
    FloatType,
    ShortType,
    StructField,
)

from riskloom.functions.quantiles import collect_sorted
from riskloom.operators.skew import (
    join_lookup,
    salted_join,
    estimate_task_count,
    estimate_tasks_by_size,
)
from riskloom.workspace import checkpoint_with_metrics

BROADCAST_BYTES_SETTING = "spark.riskloom.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 128 << 20
BLOCK_BYTES_SETTING = "spark.riskloom.blockBytes"
_DEFAULT_BLOCK_BYTES = 384 << 20
# Tasks that only stream series can be this many times larger than those that aggregate by date.
_STREAMING_TASK_RATIO = 8
_DATE_SLICES = 8
# Grid tasks keep only their sums in memory, and more groups per task means more series reuse.
_GRID_TASK_RATIO = 32
# Decoding dates has a cost per joined row, so tables just over the broadcast limit stay unencoded.
_PRUNING_RATIO = 4 / 3
# With this many broadcast series per block, no remaining key is frequent enough to skew the blocks.
_SHARED_PER_BLOCK = 16
_NULL_FLAG_BYTES = 1 / 8
_VALUE_BYTES = {ByteType(): 1, ShortType(): 2, DateType(): 4, FloatType(): 4}


def pack(daily_df: DataFrame, keys: Sequence[str], **arrays: str) -> DataFrame:
    """Aggregate one row per key and date into one row per key.

    The result has a ``dates`` array in ascending order and an aligned array for each
    ``array_name="column"`` argument.
    """
    sorted_days = collect_sorted(struct("trade_date", *arrays.values()))
    fields = {"dates": "trade_date", **arrays}
    return (
        daily_df.groupBy(*keys)
        .agg(sorted_days.alias("days"))
        .select(
            *keys, *(col("days")[column].alias(name) for name, column in fields.items())
        )
    )


def unpack(packed_df: DataFrame, **columns: str) -> DataFrame:
    """Reverse :func:`pack`: explode to one row per date, with each ``column="array_name"``."""
    scalar_cols = [field.name for field in packed_df.schema if not _is_array(field)]
    value_cols = (col(array)[col("day")].alias(name) for name, array in columns.items())
    return packed_df.select("*", posexplode("dates").alias("day", "trade_date")).select(
        *scalar_cols, "trade_date", *value_cols
    )


class _HotKeys(NamedTuple):
    """The hot ``keys`` to broadcast from an oversized table, if any, and their statistics."""

    keys: DataFrame | None = None
    n_holders: int = 0
    n_series: int = 0
    n_bytes: int = 0


@dataclass(frozen=True)
class SeriesTable:
    """A checkpointed table of packed series with size statistics, used as a join's right side.

    Non-key columns are numbers, dates, or equal-length arrays of them. The statistics therefore
    bound the table's size in bytes, which determines whether a join can broadcast it.
    """

    rows: DataFrame
    key: str
    n_series: int
    n_values: int
    key_bytes: int
    #: The size when it cannot be derived from the other statistics, as with gap-encoded dates.
    measured_bytes: int | None = None

    @classmethod
    def store(cls, packed_df: DataFrame, key: str = "symbol") -> Self:
        series_length = F.size(
            next(field.name for field in packed_df.schema if _is_array(field))
        )
        key_length = octet_length(col(key).cast("string"))
        rows, metrics = checkpoint_with_metrics(
            packed_df,
            n_series=count("*"),
            n_values=F.sum(series_length),
            key_bytes=F.sum(key_length),
        )
        return cls(rows, key, **metrics)

    @property
    def n_bytes(self) -> int:
        """An upper bound on the table's in-memory size."""
        if self.measured_bytes is not None:
            return self.measured_bytes
        return self.key_bytes + self._bytes_of(self.n_series, self.n_values)

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= self._broadcast_limit()

    def _bytes_of(self, n_rows: int, n_values: int) -> int:
        element_types = (
            field.dataType.elementType for field in self.rows.schema if _is_array(field)
        )
        bytes_per_value = sum(_VALUE_BYTES.get(dtype, 8) + 1 for dtype in element_types)
        return n_rows * 32 * len(self.rows.columns) + n_values * bytes_per_value

    def _row_bytes(self, n_slices: int = 1) -> Column:
        """Return an upper bound on a series' in-memory size when split into ``n_slices`` rows."""
        size = octet_length(col(self.key).cast("string")) + self._bytes_of(n_slices, 0)
        for field in filter(_is_array, self.rows.schema):
            bytes_per_value = (
                _VALUE_BYTES.get(field.dataType.elementType, 8) + _NULL_FLAG_BYTES
            )
            size += greatest(F.size(field.name), lit(0)) * bytes_per_value
        return ceil(size)

    def _broadcast_limit(self) -> int:
        conf = self.rows.sparkSession.conf
        return int(conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))

    def tasks_for(self, n_left_rows: int) -> int:
        """Estimate the task count for exploding one series for each of ``n_left_rows`` rows."""
        n_exploded = n_left_rows * self.n_values // max(self.n_series, 1)
        return estimate_task_count(self.rows.sparkSession, n_exploded)

    def select(self, *columns: Column | str) -> Self:
        """Project the key and ``columns``, reusing the statistics. Arrays must not get longer."""
        return replace(self, rows=self.rows.select(self.key, *columns))

    def with_suffix(self, suffix: str) -> Self:
        """Append ``suffix`` to every column name, so that one row can be joined to two series."""
        rows = self.rows.toDF(*(name + suffix for name in self.rows.columns))
        return replace(self, rows=rows, key=self.key + suffix)

    def lookup(self, left_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``left_df`` for workloads that read only a few series values per row."""
        if self.fits_broadcast:
            return left_df.join(broadcast(self.rows), self.key, how)
        return join_lookup(left_df, self.rows.hint("merge"), [self.key], how)

    def attach(
        self, left_df: DataFrame, n_left_rows: int, spread_by: Sequence[str]
    ) -> DataFrame:
        """Inner join for workloads that read a full series for each of up to ``n_left_rows`` rows.

        ``spread_by`` names the salting columns, which distinguish rows with the same join key.
        """
        if self.fits_broadcast:
            return self.lookup(left_df)
        tasks = self.tasks_for(n_left_rows // _STREAMING_TASK_RATIO)
        return salted_join(
            left_df,
            self.rows,
            [self.key],
            spread_by=spread_by,
            n_rows=n_left_rows,
            tasks=tasks,
        )

    def scatter(
        self, left_df: DataFrame, n_left_rows: int, spread_by: Sequence[str]
    ) -> DataFrame:
        """Like :meth:`attach`, for a ``left_df`` that is skewed or has too few partitions."""
        if self.fits_broadcast:
            tasks = self.tasks_for(n_left_rows // _STREAMING_TASK_RATIO)
            left_df = left_df.repartition(tasks, *spread_by, self.key)
        return self.attach(left_df, n_left_rows, spread_by)

    def gather(
        self, left_df: DataFrame, n_left_rows: int, group_keys: Sequence[str]
    ) -> DataFrame:
        """Like :meth:`attach`, with each bounded-size group in one partition, sorted by series key.

        Sorting makes floating-point sums over a group deterministic. If the table is too large to
        broadcast, only its hot keys are broadcast. Each task then processes a block of groups and
        receives one copy of every other series they reference. Much larger tables have their dates
        gap-encoded first, so that more series fit in the broadcast and in each block.
        """
        calendar = self._usual_dates() if self._is_worth_abridging() else None
        if calendar is None:
            return self._gather(left_df, n_left_rows, group_keys)
        joined = self._abridged(calendar)._gather(left_df, n_left_rows, group_keys)
        decoded_dates = when(col("lists_gaps"), array_except(calendar, "dates"))
        return joined.withColumn("dates", coalesce(decoded_dates, "dates")).drop(
            "lists_gaps"
        )

    def _is_worth_abridging(self) -> bool:
        has_dates = ("dates", "array<date>") in self.rows.dtypes
        return has_dates and 0 < self._broadcast_limit() * _PRUNING_RATIO < self.n_bytes

    def _usual_dates(self) -> Column | None:
        """Return the sorted dates present in more than half of the series, or None if none are.

        The result is always shorter than twice the mean series length.
        """
        counts = (
            self.rows.select(explode("dates").alias("date")).groupBy("date").count()
        )
        common_dates = counts.filter(col("count") * 2 > self.n_series).select(
            unix_date("date")
        )
        epoch_days = sorted(day for (day,) in common_dates.collect() if day is not None)
        dates_sql = ", ".join(f"date_from_unix_date({day})" for day in epoch_days)
        return expr(f"array({dates_sql})") if epoch_days else None

    def _abridged(self, calendar: Column) -> Self:
        """Gap-encode ``dates`` as the ``calendar`` dates a series lacks, flagged by ``lists_gaps``.

        A series keeps its original dates unless the encoding is both shorter and lossless.
        """
        dates, gaps = col("dates"), col("gaps")
        should_encode = (F.size(gaps) < F.size(dates)) & (
            array_except(calendar, gaps) == dates
        )
        flagged = self.rows.withColumn(
            "gaps", array_except(calendar, dates)
        ).withColumn("lists_gaps", should_encode)
        rows = flagged.withColumn(
            "dates", when(col("lists_gaps"), gaps).otherwise(dates)
        )
        table = replace(self, rows=rows.drop("gaps"))
        return replace(
            table, measured_bytes=table.rows.agg(F.sum(table._row_bytes())).first()[0]
        )

    def _gather(
        self, left_df: DataFrame, n_left_rows: int, group_keys: Sequence[str]
    ) -> DataFrame:
        def sort_partitions(df: DataFrame) -> DataFrame:
            # Sort before the join to avoid moving arrays. Spark eliminates a sort below a join
            # unless something depends on row order, hence the always-true filter on the row ID.
            sorted_df = df.sortWithinPartitions(*group_keys, self.key)
            return sorted_df.filter(monotonically_increasing_id() >= 0)

        if self.fits_broadcast:
            return self.lookup(
                sort_partitions(
                    left_df.repartition(self.tasks_for(n_left_rows), *group_keys)
                )
            )
        hot = self._most_held(left_df)
        hot_keys = hot.keys
        n_blocks = self._blocks_for(n_left_rows, hot)
        blocked_df = self._blocked(left_df, group_keys, n_blocks, hot)
        cold_df = (
            left_df
            if hot_keys is None
            else left_df.join(hot_keys, self.key, "left_anti")
        )
        replicas = (
            self._requested(self._blocked(cold_df, group_keys, n_blocks, hot), hot_keys)
            .withColumn("block", explode("block"))
            .repartitionById(n_blocks, "block")
            .hint("shuffle_hash")
        )
        sorted_df = sort_partitions(blocked_df.repartitionById(n_blocks, "block"))
        if hot_keys is None:
            return sorted_df.join(replicas, ["block", self.key]).drop("block")
        hot_series = self.rows.join(hot_keys, self.key, "left_semi")
        return _join_local_or_broadcast(
            sorted_df, replicas, ["block", self.key], hot_series, [self.key]
        ).drop("block")

    def _most_held(self, left_df: DataFrame, n_slices: int = 1) -> _HotKeys:
        """Find the most frequent join keys whose series together fit within the broadcast limit.

        The size estimate allows for splitting each series into ``n_slices`` rows.
        """
        limit = self._broadcast_limit()
        mean_bytes = self.n_bytes // max(self.n_series, 1)
        max_keys = limit // max(mean_bytes + self._bytes_of(n_slices - 1, 0), 1)
        if max_keys < 1:
            return _HotKeys()
        sizes = self.rows.select(self.key, self._row_bytes(n_slices).alias("n_bytes"))
        sort_order = desc("count"), self.key
        key_counts = left_df.groupBy(self.key).count().join(sizes, self.key, "left")
        ranked = key_counts.fillna(0, ["n_bytes"]).orderBy(*sort_order)
        # This unpartitioned window runs in a single task, but over at most max_keys rows.
        cumulative_bytes = F.sum("n_bytes").over(Window.orderBy(*sort_order))
        top_keys, metrics = checkpoint_with_metrics(
            ranked.limit(max_keys)
            .withColumn("filled", cumulative_bytes)
            .filter(col("filled") <= limit),
            n_holders=F.sum("count"),
            n_series=count("*"),
            n_bytes=F.sum("n_bytes"),
        )
        return _HotKeys(broadcast(top_keys.select(self.key)), **metrics)

    def _blocked(
        self,
        left_df: DataFrame,
        group_keys: Sequence[str],
        n_blocks: int,
        hot: _HotKeys,
    ) -> DataFrame:
        """Assign each group a ``block`` from the minimum hash of its non-broadcast series keys.

        Groups with the same minimum are co-located and share one replica of that series. With too
        few ``hot`` keys to rule out skew, the group keys are hashed instead. Filtering out rows
        with ``hot`` keys does not change the block of any other row.
        """
        if hot.n_series < n_blocks * _SHARED_PER_BLOCK:
            return left_df.withColumn("block", pmod(F.hash(*group_keys), n_blocks))
        cold_key_hash = when(col("is_shared").isNull(), F.hash(self.key))
        min_hash = F.min(cold_key_hash).over(Window.partitionBy(*group_keys))
        return (
            left_df.join(hot.keys.withColumn("is_shared", lit(True)), self.key, "left")
            .withColumn(
                "block", pmod(coalesce(min_hash, F.hash(*group_keys)), n_blocks)
            )
            .drop("is_shared")
        )

    def _requested(
        self, blocked_df: DataFrame, hot_keys: DataFrame | None
    ) -> DataFrame:
        """Return the series not in ``hot_keys``, each with every ``block`` that references it."""
        rows = self.rows
        if hot_keys is not None:
            rows, blocked_df = (
                side.join(hot_keys, self.key, "left_anti")
                for side in (rows, blocked_df)
            )
        blocks_by_key = blocked_df.groupBy(self.key).agg(
            collect_set("block").alias("block")
        )
        return rows.hint("merge").join(blocks_by_key, self.key)

    def _blocks_for(self, n_left_rows: int, hot: _HotKeys) -> int:
        """Return the fewest blocks, in full task waves, whose series fit the block size limit.

        ``hot`` series are excluded because they are broadcast. The remaining keys are assumed to
        be uniformly distributed, which is the worst case for distinct series per block.
        """
        spark = self.rows.sparkSession
        limit = int(spark.conf.get(BLOCK_BYTES_SETTING, str(_DEFAULT_BLOCK_BYTES)))
        cores = spark.sparkContext.defaultParallelism
        cold_bytes = self.n_bytes - hot.n_bytes
        n_cold_rows = n_left_rows - hot.n_holders
        if cold_bytes <= limit or n_cold_rows <= 0:
            return cores
        size_fraction = limit / cold_bytes
        rows_per_key = n_cold_rows / max(self.n_series - hot.n_series, 1)
        row_fraction = (
            1 - (1 - size_fraction) ** (1 / rows_per_key)
            if rows_per_key > 1
            else size_fraction / rows_per_key
        )
        return math.ceil(1 / (row_fraction * cores)) * cores

    def deal(
        self, left_df: DataFrame, n_left_rows: int, group_keys: Sequence[str]
    ) -> DataFrame:
        """Join to a large table, co-locating all of a group's values for a date in one partition.

        Partitions form a grid of a few date slices by many blocks of groups. Left rows are cheap
        to replicate to every slice, and a series is shuffled once per block that references it
        rather than once per left row. Also grouping the result by ``task`` avoids another shuffle.
        The join output is ordered by series key, so the series copied onto each left row are never
        sorted or materialized. Hot keys are broadcast instead, up to the broadcast limit.
        """
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        n_exploded = n_left_rows * self.n_values // max(self.n_series, 1)
        n_blocks = math.ceil(
            estimate_tasks_by_size(cores, n_exploded // _GRID_TASK_RATIO) / _DATE_SLICES
        )
        array_cols = [field.name for field in self.rows.schema if _is_array(field)]
        block_id = pmod(F.hash(*group_keys), n_blocks)
        slice_ids = explode(lit(list(range(_DATE_SLICES))))

        def is_in_slice(day: Column) -> Column:
            return pmod(F.hash(day["dates"]), _DATE_SLICES) == col("slice")

        def split_into_slices(series: DataFrame) -> DataFrame:
            return (
                series.withColumn("slice", slice_ids)
                .withColumn("days", F.filter(arrays_zip(*array_cols), is_in_slice))
                .withColumns({name: col("days")[name] for name in array_cols})
                .drop("days")
            )

        def repartition_by_task(df: DataFrame) -> DataFrame:
            with_task_id = df.withColumn(
                "task", col("block") * _DATE_SLICES + col("slice")
            )
            return with_task_id.drop("block", "slice").repartitionById(
                n_blocks * _DATE_SLICES, "task"
            )

        hot_keys = self._most_held(left_df, _DATE_SLICES).keys
        blocked_df = left_df.withColumn("block", block_id)
        cold_series = split_into_slices(self._requested(blocked_df, hot_keys))
        replicas = repartition_by_task(
            cold_series.withColumn("block", explode("block"))
        ).hint("merge")
        partitioned_df = repartition_by_task(blocked_df.withColumn("slice", slice_ids))
        if hot_keys is None:
            return partitioned_df.join(replicas, ["task", self.key])
        hot_series = split_into_slices(self.rows.join(hot_keys, self.key, "left_semi"))
        partitioned_df = partitioned_df.withColumn("slice", col("task") % _DATE_SLICES)
        joined = _join_local_or_broadcast(
            partitioned_df,
            replicas,
            ["task", self.key],
            hot_series,
            ["slice", self.key],
        )
        return joined.drop("slice")


def _join_local_or_broadcast(
    left_df: DataFrame,
    replicas: DataFrame,
    replica_keys: list[str],
    hot_series: DataFrame,
    broadcast_keys: list[str],
) -> DataFrame:
    """Inner join to the co-partitioned ``replicas``, falling back to broadcast ``hot_series``."""
    replicas, hot_series = (
        side.withColumn("is_found", lit(True)) for side in (replicas, hot_series)
    )
    aliases = {
        name: f"shared_{name}"
        for name in hot_series.columns
        if name not in broadcast_keys
    }
    return (
        left_df.join(replicas, replica_keys, "left")
        .join(broadcast(hot_series.withColumnsRenamed(aliases)), broadcast_keys, "left")
        .withColumns({name: coalesce(name, alias) for name, alias in aliases.items()})
        .filter("is_found")
        .drop("is_found", *aliases.values())
    )


def _is_array(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType)
