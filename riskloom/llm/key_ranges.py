"""Range partitioning on a binary sort key (``position``).

Spark's built-in range partitioning does not expose its boundaries, and rescans every column just to
sample them. Here the boundaries come from the sort key alone and can be reused for other tables.
"""

from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lpad,
    spark_partition_id,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from riskloom.functions.arrays import evaluate_once
from riskloom.operators.skew import estimate_task_count

_SAMPLES_PER_RANGE = 32
_SAMPLE_PREFIX_BYTES = 512


class RangePartitioner:
    """Splits ``position`` into balanced ranges, one per task, using a few samples per range.

    The number of ranges scales with the row count. ``is_crowded`` indicates skew: a single key has
    more rows than one range should hold.
    """

    def __init__(self, positions: DataFrame):
        n_rows = positions.count()
        n_samples = (
            estimate_task_count(positions.sparkSession, n_rows) * _SAMPLES_PER_RANGE
        )
        sample = positions.sample(min(n_samples / max(n_rows, 1), 1.0), seed=0)
        prefixes = sample.select(substring("position", 1, _SAMPLE_PREFIX_BYTES))
        sorted_prefixes = sorted(bytes(prefix) for (prefix,) in prefixes.collect())
        self._borders = sorted(
            set(sorted_prefixes[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE])
        )
        self.is_crowded = any(
            map(eq, sorted_prefixes, sorted_prefixes[_SAMPLES_PER_RANGE:])
        )

    def __len__(self) -> int:
        return len(self._borders) + 1

    def number_of(self, position: Column) -> Column:
        """Return the partition id: the number of boundaries <= ``position``, by binary search."""
        if not self._borders:
            return lit(0)
        boundaries = expr(
            "array(" + ", ".join(f"X'{bound.hex()}'" for bound in self._borders) + ")"
        )
        strides = lit(
            [1 << bit for bit in reversed(range(len(self._borders).bit_length()))]
        )

        def binary_search(key: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                can_advance = try_element_at(boundaries, index + stride) <= key
                return when(can_advance, index + stride).otherwise(index)

            return aggregate(strides, lit(0), advance)

        return evaluate_once(position, binary_search)


def sort_globally(texts: DataFrame, *keys: str) -> DataFrame:
    """Sort across partitions by integer ``keys``, nulls last, adding the partition id as ``part``.

    Ties are broken by the text hash, then by a hash of the other columns. Boundaries come from the
    keys alone, which avoids reading the texts, unless one key is too skewed for a single task. In
    that case they also use the hashes and the row's input partition id. The partition id acts as a
    salt that splits even identical rows, whose order does not matter, and is stable across retries.
    """
    other_cols = texts.drop(*keys, "text_key", "text").columns
    tiebreakers = [col("text_key"), xxhash64("text_key", *other_cols)]
    sort_key = _encode_sort_key(*map(col, keys))
    partitioner = RangePartitioner(texts.select(sort_key.alias("position")))
    if partitioner.is_crowded:
        sort_key = _encode_sort_key(
            *map(col, keys), *tiebreakers, xxhash64(spark_partition_id())
        )
        partitioner = RangePartitioner(texts.select(sort_key.alias("position")))
    assigned_df = texts.withColumn("part", partitioner.number_of(sort_key))
    sort_order = [*map(asc_nulls_last, keys), *tiebreakers]
    return assigned_df.repartitionById(len(partitioner), "part").sortWithinPartitions(
        *sort_order
    )


def _encode_sort_key(*columns: Column) -> Column:
    return concat(*map(_to_sortable_string, columns)).cast("binary")


def _to_sortable_string(number: Column) -> Column:
    digits = lpad(F.hex(number.cast("long").bitwiseXOR(lit(-(2**63)))), 16, "0")
    return coalesce(digits, lit("~"))
