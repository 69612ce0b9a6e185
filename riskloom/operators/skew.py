"""Task sizing and joins for skewed data, where a hot key such as a popular symbol dominates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from riskloom.session import get_shuffle_partitions

# Small enough for a task's sums to fit in the CPU cache, which nearly halves aggregation time.
_VALUES_PER_TASK = 400_000
_MAX_TASKS_PER_CORE = 256
_MAX_TASKS = 50_000
_SALTS_PER_TASK = 8


def estimate_task_count(spark: SparkSession, n_values: int = 0) -> int:
    """Estimate the number of tasks needed to process ``n_values`` values.

    Adaptive query execution (AQE) sizes tasks by input bytes, which yields far too few tasks when
    every row explodes into a full history. Such stages need an explicit partition count.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(get_shuffle_partitions(spark), estimate_tasks_by_size(cores, n_values))


def estimate_tasks_by_size(cores: int, n_values: int) -> int:
    """Like :func:`estimate_task_count`, for stages where each extra task adds shuffle volume."""
    waves = min(n_values // (_VALUES_PER_TASK * cores) + 1, _MAX_TASKS_PER_CORE)
    return max(cores, min(waves * cores, _MAX_TASKS))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup with few rows per key, leaving broadcasting and skew handling to AQE.

    Spark splits a skewed partition only if both sides come directly from a shuffle, and a lookup
    that was just aggregated by its keys needs none. Adding a hash to the join keys forces one.
    """
    key_hash = xxhash64(*keys)
    joined = df.withColumn("key_hash", key_hash).join(
        lookup_df.withColumn("key_hash", key_hash), [*keys, "key_hash"], how
    )
    return joined.drop("key_hash")


def semi_join(df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``other_df``. Keys may repeat on either side."""
    return join_lookup(df, other_df.select(*keys).distinct(), keys, "left_semi")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    n_rows: int,
    tasks: int,
) -> DataFrame:
    """Salted inner join for lookup rows so large that cost scales with the number of matches.

    AQE cannot detect this skew, because the many input rows of a hot key are small. Each key gets
    salts in proportion to its share of ``n_rows``, an upper bound on the row count, so only hot
    keys have their lookup row replicated. ``spread_by`` names columns that vary within a key.
    ``df`` is read twice, so it should be materialized or cheap to recompute.
    """
    rows_per_salt = n_rows // (tasks * _SALTS_PER_TASK) + 1
    # Fewer than tasks * _SALTS_PER_TASK keys can exceed rows_per_salt, which bounds the broadcast.
    hot_keys = broadcast(
        df.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_salt).alias("n_salts"))
        .filter("n_salts > 1")
    )
    n_salts = coalesce("n_salts", lit(1))
    salted_keys = [*keys, "salt"]
    left = df.join(hot_keys, list(keys), "left").withColumn(
        "salt", pmod(xxhash64(*spread_by), n_salts)
    )
    right = lookup_df.join(hot_keys, list(keys), "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    left, right = (
        side.drop("n_salts").repartition(tasks, *salted_keys) for side in (left, right)
    )
    return left.join(right.hint("merge"), salted_keys).drop("salt")
