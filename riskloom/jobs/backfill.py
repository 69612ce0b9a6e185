"""Backfill rebalanced outcomes for the requested historical periods."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from riskloom.operators.periods import (
    PERIODS_PER_PASS,
    outcomes_by_period,
    iter_period_batches,
    get_bounding_period,
    filter_to_period_bounds,
)
from riskloom.operators.returns import symbol_returns
from riskloom.sources.keyed_table import KeyedTable
from riskloom.workspace import checkpoint, checkpoint_with_metrics

_OUTCOMES_SCHEMA = (
    "period_id long, portfolio_id long, n_losers long, n_dates long,"
    " worst_value long, likely_value long, best_value long, start_date date, end_date date"
)


def backfill_outcomes(
    portfolios: DataFrame,
    quotes: DataFrame,
    periods: DataFrame,
    output: str,
    *,
    redo: Collection[int] = (),
    periods_per_pass: int = PERIODS_PER_PASS,
) -> DataFrame:
    """Compute the periods missing from ``output`` or listed in ``redo``, and return all outcomes.

    Each batch upserts the rows for its own periods, plus one completion marker per period: a row
    with a null ``portfolio_id`` that records the period's date range as done even if it has no
    outcomes. A period is recomputed if its date range has changed.
    """
    table = KeyedTable(
        portfolios.sparkSession, f"{output}/outcomes", _OUTCOMES_SCHEMA, ["period_id"]
    )
    period_id = col("period_id")
    is_marker = col("portfolio_id").isNull()
    period_cols = ["period_id", "start_date", "end_date"]

    completed_df = table.read().filter(is_marker & ~period_id.isin(*redo))
    missing_df = periods.select(*period_cols).subtract(
        completed_df.select(*period_cols)
    )
    pending_df, metrics = checkpoint_with_metrics(missing_df, n_periods=count("*"))
    returns = symbol_returns(quotes)
    if metrics["n_periods"] > periods_per_pass:
        returns = checkpoint(
            filter_to_period_bounds(returns, [get_bounding_period(pending_df)])
        )
    for batch in iter_period_batches(pending_df, periods_per_pass):
        markers_df = pending_df.filter(
            period_id.isin(*(period.period_id for period in batch))
        )
        outcomes = outcomes_by_period(portfolios, returns, batch)
        table.upsert(outcomes.unionByName(markers_df, allowMissingColumns=True))
    return table.read().filter(~is_marker).drop("start_date", "end_date")
