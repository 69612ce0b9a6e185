"""Minimum-variance single-symbol hedge for each portfolio, among the symbols it does not hold.

The search is exhaustive. Blocks of portfolios are cogrouped with blocks of symbols into tiles of
bounded size, and each tile emits only the best symbol per portfolio. A series is replicated to
every tile it belongs to, so tiles are as large as a task can hold and are processed in batches.
The compute cost still scales with portfolios times symbols.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.models.factors import filter_non_constant_series
from riskloom.models.matrices import flatten_lists, align_to_calendar
from riskloom.operators.book import Book
from riskloom.operators.scenarios import portfolio_daily_returns
from riskloom.operators.series import SeriesTable, pack

_HEDGES_SCHEMA = (
    "portfolio_id long, n_dates long, symbol string, correlation double, hedge_weight double,"
    " stddev_bp double, hedged_stddev_bp double"
)
# Below this ratio of centred to raw sum of squares, a series is constant up to rounding error.
_MIN_VARIATION = 1e-12
_PORTFOLIOS_PER_BATCH = 512
_SYMBOLS_PER_BATCH = 1024


def best_hedges(book: Book, min_dates: int = 60, tile_side: int = 48_000) -> DataFrame:
    """Find, for each portfolio, the symbol it does not hold with the highest absolute correlation.

    ``hedge_weight`` is the hedge position as a fraction of the portfolio total, negative for a
    short sale. All statistics use the portfolio's complete dates, of which it needs ``min_dates``;
    missing symbol returns are filled with zero. The book's history must cover the whole market.
    """
    packed = pack(portfolio_daily_returns(book), ["portfolio_id"], returns="change_bp")
    changes = SeriesTable.store(
        filter_non_constant_series(packed, min_dates), "portfolio_id"
    )
    parallelism = packed.sparkSession.sparkContext.defaultParallelism
    n_symbol_blocks = math.ceil(book.history.n_series / tile_side) or 1
    min_tiles = math.ceil(changes.n_series / tile_side) * n_symbol_blocks
    n_portfolio_blocks = (
        math.ceil(min_tiles / parallelism) * parallelism // n_symbol_blocks or 1
    )
    symbol_block = pmod(F.hash("symbol"), n_symbol_blocks).alias("symbol_block")

    held_symbols = book.positions.groupBy("portfolio_id", symbol_block).agg(
        collect_list("symbol").alias("held")
    )
    portfolios = (
        changes.rows.withColumn("symbol_block", _explode_block_ids(n_symbol_blocks))
        .join(held_symbols, ["portfolio_id", "symbol_block"], "left")
        .withColumn("portfolio_block", pmod(F.hash("portfolio_id"), n_portfolio_blocks))
    )
    symbols = book.history.rows.select("symbol", "dates", "returns", symbol_block)
    symbols = symbols.withColumn(
        "portfolio_block", _explode_block_ids(n_portfolio_blocks)
    )
    schema = StructType.fromDDL(_HEDGES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def find_tile_hedges(tile_portfolios: pa.Table, tile_symbols: pa.Table) -> pa.Table:
        if not (len(tile_portfolios) and len(tile_symbols)):
            return arrow_schema.empty_table()
        results = _search_tile(tile_portfolios, tile_symbols)
        return pa.concat_tables(
            pa.table(result, schema=arrow_schema) for result in results
        )

    def group_by_tile(df: DataFrame) -> GroupedData:
        tile_id = col("portfolio_block") * n_symbol_blocks + col("symbol_block")
        n_tiles = n_portfolio_blocks * n_symbol_blocks
        return (
            df.withColumn("tile", tile_id)
            .repartitionById(n_tiles, "tile")
            .groupBy("tile")
        )

    best_hedge = max_by(
        struct(*schema.names), struct(F.abs("correlation"), "symbol")
    ).alias("best")
    candidates = (
        group_by_tile(portfolios)
        .cogroup(group_by_tile(symbols))
        .applyInArrow(find_tile_hedges, schema)
    )
    return candidates.groupBy("portfolio_id").agg(best_hedge).select("best.*")


def _search_tile(portfolios: pa.Table, symbols: pa.Table) -> Iterator[dict]:
    batches = chain(
        *(table.to_batches(_SYMBOLS_PER_BATCH) for table in (portfolios, symbols))
    )
    calendar = reduce(
        np.union1d, (np.unique(flatten_lists(batch["dates"])) for batch in batches)
    )
    symbol_names = symbols["symbol"].combine_chunks().sort("descending")
    symbol_indices = pc.index_in(symbols["symbol"], symbol_names)
    returns = np.empty((len(symbol_names), len(calendar)))
    for batch in symbols.append_column("place", symbol_indices).to_batches(
        _SYMBOLS_PER_BATCH
    ):
        returns[batch["place"].to_numpy()] = align_to_calendar(
            batch, calendar, fill=0.0
        )
    for batch in portfolios.to_batches(_PORTFOLIOS_PER_BATCH):
        yield _search(batch, align_to_calendar(batch, calendar), symbol_names, returns)


def _select_hedge_symbols(
    changes: np.ndarray,
    is_observed: np.ndarray,
    returns: np.ndarray,
    held_pairs: np.ndarray,
) -> np.ndarray:
    """Return the row index in ``returns`` that most reduces each portfolio's variance.

    Ties go to the first row, and -1 means there is no candidate. ``held_pairs`` lists the
    (portfolio, row) index pairs to exclude.
    """
    date_mask = is_observed.any(axis=0)
    rows = np.arange(len(changes))
    changes = changes.compress(date_mask, axis=1)
    is_observed = is_observed.compress(date_mask, axis=1).astype(float)
    n_dates = is_observed.sum(axis=1, keepdims=True)
    best_indices = np.full(len(rows), -1)
    max_reduction = np.full(len(rows), -1.0)
    for start in range(0, len(returns), _SYMBOLS_PER_BATCH):
        batch_returns = returns[start : start + _SYMBOLS_PER_BATCH].compress(
            date_mask, axis=1
        )
        sum_squares = is_observed @ (batch_returns**2).T
        scatter = sum_squares - (is_observed @ batch_returns.T) ** 2 / n_dates
        is_candidate = scatter > _MIN_VARIATION * sum_squares
        portfolio_indices, symbol_indices = held_pairs[
            :, (held_pairs[1] >= start) & (held_pairs[1] < start + len(batch_returns))
        ]
        is_candidate[portfolio_indices, symbol_indices - start] = False
        reduction = np.full_like(scatter, -1)
        np.divide(
            (changes @ batch_returns.T) ** 2, scatter, out=reduction, where=is_candidate
        )
        batch_best = reduction.argmax(axis=1)
        is_better = reduction[rows, batch_best] > max_reduction
        best_indices[is_better], max_reduction[is_better] = (
            start + batch_best[is_better],
            reduction[rows, batch_best][is_better],
        )
    return best_indices


def _search(
    portfolios: pa.RecordBatch,
    changes: np.ndarray,
    symbol_names: pa.Array,
    returns: np.ndarray,
) -> dict:
    is_observed = np.isfinite(changes)
    n_dates = is_observed.sum(axis=1)
    changes = _demean_rows(changes)
    portfolio_indices = np.repeat(
        np.arange(len(portfolios)), portfolios["held"].value_lengths().fill_null(0)
    )
    held_pairs = np.array(
        [
            portfolio_indices,
            pc.index_in(portfolios["held"].flatten(), symbol_names).to_numpy(),
        ]
    )
    best_indices = _select_hedge_symbols(changes, is_observed, returns, held_pairs)

    rows = np.flatnonzero(best_indices >= 0)
    best_indices = best_indices[rows]
    portfolio_changes = changes[rows]
    n_dates = n_dates[rows]
    hedge_returns = _demean_rows(
        np.where(is_observed[rows], returns[best_indices], np.nan)
    )
    dot_product = (portfolio_changes * hedge_returns).sum(axis=1)
    portfolio_norm = np.linalg.norm(portfolio_changes, axis=1)
    hedge_norm = np.linalg.norm(hedge_returns, axis=1)
    slope = dot_product / hedge_norm**2
    residual_norm = np.linalg.norm(
        portfolio_changes - slope[:, None] * hedge_returns, axis=1
    )
    return {
        "portfolio_id": portfolios["portfolio_id"].take(rows),
        "n_dates": n_dates,
        "symbol": symbol_names.take(best_indices),
        "correlation": (dot_product / (portfolio_norm * hedge_norm)).clip(-1, 1),
        "hedge_weight": -slope / 100,
        "stddev_bp": portfolio_norm / np.sqrt(n_dates - 1),
        "hedged_stddev_bp": residual_norm / np.sqrt(n_dates - 1),
    }


def _demean_rows(matrix: np.ndarray) -> np.ndarray:
    """Subtract each row's mean and fill missing values with zero."""
    return np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))
