"""Reduce each portfolio's largest tail-loss contributor until its VaR is within a limit."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit, struct

from riskloom.functions.numeric import BP_TOLERANCE
from riskloom.models.matrices import map_groups, nullable, align_to_calendar
from riskloom.operators.attribution import sum_tail_returns
from riskloom.operators.book import Book
from riskloom.operators.skew import join_lookup
from riskloom.workspace import checkpoint

_SCHEMA = "portfolio_id long, symbol string, n_halvings int, weight double, p05_bp long"


def rebalance_to_limit(
    book: Book, limit_bp: int = -150, max_halvings: int = 10
) -> DataFrame:
    """Repeatedly halve the position that loses most on the worst 5 percent of days.

    A portfolio stops once its 5th percentile is at least ``limit_bp``, or after ``max_halvings``.
    Narrow portfolios run all iterations within one task. Those too wide for a single task run each
    iteration as a Spark job, with the same result.
    """
    narrow, wide = book.split_by_width()
    result = _rebalance_within_partitions(narrow, limit_bp, max_halvings)
    if wide is not None:
        result = result.unionByName(
            _rebalance_across_partitions(wide, limit_bp, max_halvings)
        )
    return result.withColumn("within_limit", col("p05_bp") >= limit_bp)


def _rebalance_within_partitions(
    book: Book, limit_bp: int, max_halvings: int
) -> DataFrame:
    def rebalance_portfolio(
        weights: np.ndarray, returns: np.ndarray
    ) -> tuple[np.ndarray, float]:
        halvings = np.zeros(len(weights), dtype=np.int32)
        while True:
            current_weights = weights * 0.5**halvings
            changes_bp = np.ceil(100 * (current_weights @ returns) - BP_TOLERANCE)
            tail_idx = changes_bp.argsort(kind="stable")[
                : math.ceil(len(changes_bp) / 20)
            ]
            if changes_bp[tail_idx[-1]] >= limit_bp or halvings.sum() == max_halvings:
                return halvings, changes_bp[tail_idx[-1]]
            halvings[(current_weights * returns[:, tail_idx].sum(axis=1)).argmin()] += 1

    def rebalance_batch(batch: pa.RecordBatch, portfolio_slices: list[slice]) -> dict:
        returns, counts = (
            align_to_calendar(batch, None, name, 0.0) for name in ("returns", "counts")
        )
        weights = batch["weight"].to_numpy()
        halvings = np.zeros(len(weights), dtype=np.int32)
        p05_bp = np.full(len(weights), np.nan)
        for rows in portfolio_slices:
            is_complete = counts[rows].sum(axis=0) >= rows.stop - rows.start
            if is_complete.any():
                halvings[rows], p05_bp[rows] = rebalance_portfolio(
                    weights[rows], returns[rows, is_complete]
                )
        return {
            "portfolio_id": batch["portfolio_id"],
            "symbol": batch["symbol"],
            "n_halvings": halvings,
            "weight": weights * 0.5**halvings,
            "p05_bp": nullable(p05_bp).cast(pa.int64(), safe=False),
        }

    series = book.with_small_counts().series_by_portfolio()
    rebalanced = map_groups(series, ["portfolio_id"], rebalance_batch, _SCHEMA)
    return rebalanced.filter(col("p05_bp").isNotNull())


def _rebalance_across_partitions(
    book: Book, limit_bp: int, max_halvings: int
) -> DataFrame:
    positions = book.positions.withColumn("n_halvings", lit(0))
    columns = positions.columns
    contribution = struct(
        (col("weight") * col("tail_pct")).alias("tail_change_pct"), "symbol"
    )
    halve_flag = col("symbol").eqNullSafe(col("harmful")).cast("int")
    for iteration in range(max_halvings + 1):
        position_risk = checkpoint(
            sum_tail_returns(book.with_positions(positions)).select(
                *columns, "tail_pct", array_max("tail.change_bp").alias("p05_bp")
            )
        )
        breaches = position_risk.filter(col("p05_bp") < limit_bp)
        if iteration == max_halvings or breaches.isEmpty():
            break
        worst_symbols = breaches.groupBy("portfolio_id").agg(
            F.min(contribution)["symbol"].alias("harmful")
        )
        positions = (
            join_lookup(position_risk, worst_symbols, ["portfolio_id"], "left")
            .withColumn("weight", col("weight") / (1 + halve_flag))
            .withColumn("n_halvings", col("n_halvings") + halve_flag)
            .select(*columns)
        )
    return position_risk.select(
        "portfolio_id", "symbol", "n_halvings", "weight", "p05_bp"
    )
