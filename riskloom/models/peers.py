"""Find highly correlated symbol pairs across the market with locality-sensitive hashing (LSH).

Correlation is the cosine of the angle between two centred series, and a random hyperplane separates
them with probability angle / pi (Charikar, STOC 2002). Each symbol gets a signature with one bit
per hyperplane. Only symbols that match on all bits of some band are compared, which shuffles just
the signatures. Exact correlations are then computed for the few pairs with similar signatures.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from riskloom.functions.arrays import array_sum
from riskloom.models.factors import filter_non_constant_series
from riskloom.models.matrices import (
    as_lists,
    build_calendar,
    flatten_lists,
    map_groups,
    map_slices,
    align_to_calendar,
)
from riskloom.operators.resampling import SEED
from riskloom.operators.returns import index_by_day, get_return_on
from riskloom.operators.series import SeriesTable
from riskloom.operators.skew import join_lookup, semi_join, estimate_task_count
from riskloom.workspace import checkpoint

_PAIR_KEYS = ("symbol_a", "symbol_b")
_SIGNATURE_BITS = 1024
_SYMBOLS_PER_BUCKET = 128
# Probability that a pair at the threshold shares no band. It is lower for more correlated pairs.
_FALSE_NEGATIVE_RATE = 0.002


@dataclass(frozen=True)
class LSHConfig:
    """LSH band sizing for a market, and the maximum Hamming distance of a candidate pair."""

    bits_per_band: int
    n_bands: int
    max_distance: int

    @classmethod
    def for_market(cls, n_symbols: int, min_correlation: float) -> Self:
        p_mismatch = max(math.acos(min_correlation) / math.pi, 1 / _SIGNATURE_BITS)
        bits = max(4, math.ceil(math.log2(n_symbols / _SYMBOLS_PER_BUCKET + 1)))
        n_bands = math.ceil(
            math.log(_FALSE_NEGATIVE_RATE) / math.log1p(-((1 - p_mismatch) ** bits))
        )
        stddev = math.sqrt(_SIGNATURE_BITS * p_mismatch * (1 - p_mismatch))
        return cls(bits, n_bands, math.ceil(_SIGNATURE_BITS * p_mismatch + 4 * stddev))


def correlated_peers(
    history: SeriesTable,
    min_correlation: float = 0.8,
    min_dates: int = 60,
    seed: int = SEED,
    tile_side: int = 1024,
) -> DataFrame:
    """Return nearly all pairs with at least ``min_correlation``, with no false positives.

    Each series spans the full market calendar, with missing returns filled with zero. A bucket
    with more than ``tile_side`` symbols is split into tiles, all of which are searched.
    """
    calendar = build_calendar(history.rows)
    config = LSHConfig.for_market(history.n_series, min_correlation)
    eligible = filter_non_constant_series(history.rows, min_dates).drop("counts")
    signatures = checkpoint(_compute_signatures(eligible, calendar, config, seed))
    candidates = checkpoint(_find_candidate_pairs(signatures, config, tile_side))
    correlations = _compute_exact_correlations(candidates, history, len(calendar))
    return correlations.filter(col("correlation") >= min_correlation)


def _compute_exact_correlations(
    pairs: DataFrame, history: SeriesTable, n_dates: int
) -> DataFrame:
    """Compute each pair's exact correlation over all ``n_dates`` dates of the market."""
    total = array_sum(col("returns"))
    sum_squares = array_sum(transform("returns", lambda value: value * value))
    moments = {"total": total, "scatter": sum_squares - total * total / n_dates}
    symbols = pairs.select(explode(array(*_PAIR_KEYS)).alias("symbol"))
    candidate_series = semi_join(
        history.rows.drop("counts"), symbols, "symbol"
    ).withColumns(moments)
    series_a = SeriesTable.store(candidate_series)
    series_b = index_by_day(series_a.rows, *moments)

    n_pairs = pairs.count()
    joined = series_a.with_suffix("_a").scatter(pairs, n_pairs, ["symbol_b"])
    joined = series_b.with_suffix("_b").attach(joined, n_pairs, ["symbol_a"])
    products = zip_with(
        "dates_a",
        "returns_a",
        lambda date, return_a: return_a * get_return_on(date, "_b"),
    )
    comoment = (
        array_sum(array_compact(products)) - col("total_a") * col("total_b") / n_dates
    )
    correlation = try_divide(comoment, sqrt(col("scatter_a") * col("scatter_b")))
    return joined.select(*_PAIR_KEYS, correlation.alias("correlation"))


def _compute_signatures(
    packed: DataFrame, calendar: np.ndarray, config: LSHConfig, seed: int
) -> DataFrame:
    """Compute each symbol's ``signature``, packed into longs, and its per-band bucket ``codes``."""

    def hash_batch(batch: pa.RecordBatch) -> dict:
        rng = np.random.default_rng(seed % 2**64)
        hyperplanes = rng.standard_normal((len(calendar), _SIGNATURE_BITS))
        permutations = rng.random((config.n_bands, _SIGNATURE_BITS)).argsort(axis=1)
        series = align_to_calendar(batch, calendar, fill=0.0)
        bits = (series - series.mean(axis=1, keepdims=True)) @ hyperplanes > 0
        codes = bits[:, permutations[:, : config.bits_per_band]] @ 2 ** np.arange(
            config.bits_per_band
        )
        return {
            "symbol": batch["symbol"],
            "signature": as_lists(np.packbits(bits, axis=1).view(np.int64)),
            "codes": as_lists(codes),
        }

    return map_slices(
        packed, hash_batch, "symbol string, signature array<long>, codes array<long>"
    )


def _find_candidate_pairs(
    signatures: DataFrame, config: LSHConfig, tile_side: int
) -> DataFrame:
    """Return the distinct pairs that share a bucket and are within the maximum Hamming distance."""
    bucket_keys = ["band", "code"]
    tile_keys = [*bucket_keys, "first_part", "second_part"]
    members = signatures.select(
        "symbol", "signature", posexplode("codes").alias(*bucket_keys)
    )
    bucket_sizes = members.groupBy(*bucket_keys).count().filter("count > 1")
    n_parts = ceil(col("count") / tile_side)
    tiled = (
        join_lookup(members, bucket_sizes, bucket_keys)
        .withColumn("part", pmod(xxhash64("symbol"), n_parts))
        .withColumn("other", explode(sequence(lit(0), n_parts - 1)))
        .withColumn("first_part", least("part", "other"))
        .withColumn("second_part", greatest("part", "other"))
        .select(*tile_keys, "part", "symbol", "signature")
        .repartition(estimate_task_count(signatures.sparkSession), *tile_keys)
        .sortWithinPartitions(*tile_keys)
    )

    def search_tile(signs: np.ndarray, parts: np.ndarray, rows: slice) -> np.ndarray:
        part, first_part, second_part = parts[:, rows]
        first_idx = np.flatnonzero(part == first_part)
        second_idx = np.flatnonzero(part == second_part)
        similarity = signs[rows][first_idx] @ signs[rows][second_idx].T
        matches = np.nonzero(similarity >= _SIGNATURE_BITS - 2 * config.max_distance)
        left = first_idx[matches[0]]
        right = second_idx[matches[1]]
        dedup_mask = (left < right) | (part[left] != part[right])
        return rows.start + np.array([left[dedup_mask], right[dedup_mask]])

    def search_batch(batch: pa.RecordBatch, tiles: list[slice]) -> dict:
        bits = np.unpackbits(flatten_lists(batch["signature"]).view(np.uint8))
        signs = bits.reshape(batch.num_rows, -1).astype(np.float32) * 2 - 1
        parts = np.array([batch[name].to_numpy() for name in ("part", *tile_keys[2:])])
        left, right = np.hstack([search_tile(signs, parts, rows) for rows in tiles])
        return {"one": batch["symbol"].take(left), "other": batch["symbol"].take(right)}

    return (
        map_groups(tiled, tile_keys, search_batch, "one string, other string")
        .select(least("one", "other"), greatest("one", "other"))
        .toDF(*_PAIR_KEYS)
        .distinct()
    )
