"""Pairwise correlations between symbols held in the same portfolio.

Symbols are never self-joined into pairs. Identical ticker lists are deduplicated, long lists are
split into tiles, and a task computes a whole tile with matrix products. It then emits only the
requested pairs, so a series is shuffled once per tile instead of once per pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
)

from riskloom.functions.quantiles import collect_sorted
from riskloom.models.matrices import map_groups, nullable, align_to_calendar
from riskloom.operators.allocation import portfolio_symbols, with_scenario_counts
from riskloom.operators.components import find_connected_components
from riskloom.operators.series import SeriesTable
from riskloom.operators.skew import join_lookup, estimate_task_count
from riskloom.workspace import checkpoint

_TILE_KEYS = ("list_id", "part_a", "part_b")
_STATISTIC_COLUMNS = ("n_dates", "covariance", "correlation")
# Below this ratio of centred to raw sum of squares, cancellation makes a variance unreliable.
_MIN_RELIABLE_RATIO = 1e-4


def held_pair_correlations(
    portfolios: DataFrame,
    history: SeriesTable,
    min_dates: int = 20,
    min_correlation: float | None = None,
    tile_side: int = 256,
) -> DataFrame:
    """Compute the covariance and correlation of every pair of symbols that share a portfolio.

    A pair needs ``min_dates`` overlapping dates. If either symbol is constant on them, the
    covariance is 0 and the correlation is null.
    """

    def compute_tile(
        returns: np.ndarray, parts: np.ndarray, tile: slice
    ) -> list[np.ndarray]:
        tile_parts = parts[tile]
        rows_a, rows_b = (
            tile.start + np.flatnonzero(tile_parts == part)
            for part in tile_parts[[0, -1]]
        )
        n_dates, covariance, correlation = _compute_pairwise_statistics(
            returns[rows_a], returns[rows_b], min_dates
        )
        pair_mask = (rows_a[:, None] < rows_b) & (n_dates >= min_dates)
        if min_correlation is not None:
            pair_mask &= correlation >= min_correlation
        rows, columns = np.nonzero(pair_mask)
        statistics = (
            statistic[pair_mask] for statistic in (n_dates, covariance, correlation)
        )
        return [rows_a[rows], rows_b[columns], *statistics]

    def compute_batch(batch: pa.RecordBatch, tiles: list[slice]) -> dict:
        returns = align_to_calendar(batch)
        parts = batch["part"].to_numpy()
        tile_results = zip(
            *(compute_tile(returns, parts, tile) for tile in tiles), strict=True
        )
        rows_a, rows_b, n_dates, covariance, correlation = map(
            np.concatenate, tile_results
        )
        return {
            "symbol_a": batch["symbol"].take(rows_a),
            "symbol_b": batch["symbol"].take(rows_b),
            "n_copies": batch["n_copies"].take(rows_a),
            "n_dates": n_dates.astype(np.int64),
            "covariance": covariance,
            "correlation": nullable(correlation),
        }

    positions = with_scenario_counts(portfolio_symbols(portfolios), history)
    tile_symbols = checkpoint(
        _build_tiles(positions.filter(col("n_scenarios") >= min_dates), tile_side)
    )
    pair_stats = map_groups(
        history.select("dates", "returns").gather(
            tile_symbols, tile_symbols.count(), _TILE_KEYS
        ),
        _TILE_KEYS,
        compute_batch,
        "symbol_a string, symbol_b string, n_copies long, n_dates long, covariance double,"
        " correlation double",
    )
    return pair_stats.groupBy("symbol_a", "symbol_b").agg(
        F.sum("n_copies").alias("n_portfolios"),
        *(F.max(name).alias(name) for name in _STATISTIC_COLUMNS)
    )


def correlation_clusters(
    portfolios: DataFrame,
    history: SeriesTable,
    min_correlation: float = 0.7,
    min_dates: int = 60,
) -> DataFrame:
    """Cluster symbols into connected components of highly correlated, jointly held pairs."""
    correlated_pairs = held_pair_correlations(
        portfolios, history, min_dates, min_correlation
    )
    edges = correlated_pairs.withColumnsRenamed({"symbol_a": "low", "symbol_b": "high"})
    components = find_connected_components(edges).toDF("cluster_name", "symbol")
    cluster_sizes = components.groupBy("cluster_name").agg(
        (count("*") + 1).alias("cluster_size")
    )
    assignments = (
        history.rows.select("symbol")
        .join(components, "symbol", "left")
        .withColumn("cluster_name", coalesce("cluster_name", "symbol"))
    )
    return join_lookup(assignments, cluster_sizes, ["cluster_name"], "left").select(
        "symbol", "cluster_name", coalesce("cluster_size", lit(1)).alias("cluster_size")
    )


def _build_tiles(positions: DataFrame, tile_side: int) -> DataFrame:
    """Return one row per tile and symbol.

    Each distinct sorted symbol list is split into parts of up to ``tile_side`` symbols. A tile
    pairs two parts, or one part with itself.
    """
    exploded_parts = explode(sequence(lit(0), col("last_part")))
    part_a = least("part", "other")
    part_b = greatest("part", "other")
    return (
        positions.groupBy("portfolio_id")
        .agg(collect_sorted("symbol").alias("symbols"))
        .filter(size("symbols") > 1)
        .groupBy("symbols")
        .agg(F.min("portfolio_id").alias("list_id"), count("*").alias("n_copies"))
        .withColumn("last_part", ((size("symbols") - 1) / tile_side).cast("int"))
        .withColumn("part", exploded_parts)
        .withColumn(
            "symbols", F.slice("symbols", col("part") * tile_side + 1, tile_side)
        )
        # Repartition before replicating each part to its tiles, which is the quadratic step.
        .repartition(estimate_task_count(positions.sparkSession), "list_id", "part")
        .withColumn("other", exploded_parts)
        .withColumns({"part_a": part_a, "part_b": part_b})
        .select(*_TILE_KEYS, "part", "n_copies", explode("symbols").alias("symbol"))
    )


def _compute_pairwise_statistics(
    a: np.ndarray, b: np.ndarray, min_dates: int
) -> tuple[np.ndarray, ...]:
    """Return overlapping date counts, covariances and correlations of rows of ``a`` and ``b``."""
    mask_a = np.isfinite(a).astype(float)
    mask_b = np.isfinite(b).astype(float)
    x = np.where(mask_a, a, 0)
    y = np.where(mask_b, b, 0)
    n_dates = mask_a @ mask_b.T
    sum_x = x @ mask_b.T
    sum_y = mask_a @ y.T
    raw_sums = np.array([x**2 @ mask_b.T, mask_a @ (y**2).T, x @ y.T])
    scatter = raw_sums - np.array([sum_x**2, sum_y**2, sum_x * sum_y]) / np.maximum(
        n_dates, 1
    )

    is_unstable = (scatter[:2] < _MIN_RELIABLE_RATIO * raw_sums[:2]).any(axis=0) & (
        n_dates >= min_dates
    )
    for row, column in np.argwhere(is_unstable):
        pair = np.array([a[row], b[column]])
        pair = pair[:, np.isfinite(pair).all(axis=0)]
        pair -= pair[:, :1]
        pair -= pair.mean(axis=1, keepdims=True)
        scatter[:, row, column] = (
            pair[0] @ pair[0],
            pair[1] @ pair[1],
            pair[0] @ pair[1],
        )

    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = scatter[2] / np.sqrt(scatter[0] * scatter[1])
        return n_dates, scatter[2] / (n_dates - 1), correlation.clip(-1, 1)
