"""Trial tables, which store a draw count per scenario instead of one row per trial.

The counts for a scenario pool are a single multinomial sample seeded by an RNG key, so they sum to
exactly the trial count and are independent of row order and of other portfolios.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit, percentile, size, transform

from riskloom.functions.quantiles import SCENARIO_BP_QUANTILES
from riskloom.functions.variates import make_rng_key, multinomial
from riskloom.operators.book import Book
from riskloom.operators.resampling import (
    SEED,
    TRIALS,
    expand_case_columns,
    trial_count,
    trials_column,
)
from riskloom.operators.series import SeriesTable, pack, unpack


def resample_rows(
    positions: DataFrame, history: SeriesTable, trials: int = TRIALS, seed: int = SEED
) -> DataFrame:
    """Sample ``trials`` (symbol, date) scenarios with replacement from each portfolio's pool.

    Draws are first allocated to symbols by their date counts, then to each symbol's dates. This
    gives the same distribution without collecting a portfolio's scenarios in a single task.
    """
    n_trials = trials_column(trials)
    allocations = trial_count(positions, history, trials, seed)
    rng_key = make_rng_key(seed, "rows", "portfolio_id", "symbol")
    sampled = _with_draw_counts(
        Book.of(allocations, history.select("dates")).series(), rng_key, col("n_trials")
    )
    return unpack(sampled, n_draws="draws").select(
        "portfolio_id", "symbol", "trade_date", "n_draws", n_trials.alias("n_trials")
    )


def resample_dates(
    daily_returns: DataFrame, trials: int = TRIALS, seed: int = SEED
) -> DataFrame:
    """Sample ``trials`` whole days per portfolio, preserving cross-sectional dependence."""
    n_trials = trials_column(trials)
    rng_key = make_rng_key(seed, "dates", "portfolio_id")
    sampled = _with_draw_counts(
        pack(daily_returns, ["portfolio_id"], changes="change_bp"), rng_key, n_trials
    )
    return unpack(sampled, change_bp="changes", n_draws="draws").withColumn(
        "n_trials", n_trials
    )


def trial_percentiles(draws: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute interpolated ``change_bp`` percentiles of a trial table, weighted by ``n_draws``."""
    percentiles = percentile(
        "change_bp", list(SCENARIO_BP_QUANTILES.values()), col("n_draws")
    )
    rounded = transform(percentiles, lambda value: F.round(value, 2))
    summary = draws.groupBy(*keys).agg(
        F.sum("n_draws").alias("n_trials"), rounded.alias("cases")
    )
    return expand_case_columns(summary)


def _with_draw_counts(
    packed_df: DataFrame, rng_key: Column, n_draws: Column
) -> DataFrame:
    """Add ``draws``, the per-date counts of ``n_draws`` uniform draws from a row's ``dates``."""
    uniform_weights = array_repeat(lit(1).cast("byte"), size("dates"))
    return packed_df.withColumn("draws", multinomial(n_draws, uniform_weights, rng_key))
