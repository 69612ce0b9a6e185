"""Bootstrap estimates of the worst, most likely and best cases from historical returns.

Only the order statistics a percentile needs are sampled, so cost does not grow with the trial
count. ``trials=None`` gives the asymptotic values. Samples depend only on the seed, portfolio and
symbol, never on row order or on other portfolios.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    inline,
    lit,
    size,
    struct,
)

from riskloom.functions.numeric import is_losing, to_basis_points
from riskloom.functions.quantiles import (
    SCENARIO_BP_QUANTILES,
    WORST,
    nearest_rank_percentile,
    sort_non_null,
    collect_sorted,
)
from riskloom.functions.variates import (
    make_rng_key,
    bootstrap_percentiles,
    interpolate_percentiles,
    multinomial,
    sample_percentile_indexes,
)
from riskloom.operators.allocation import with_scenario_counts
from riskloom.operators.series import SeriesTable
from riskloom.operators.skew import estimate_task_count

TRIALS = 1_000_000
SEED = 42


def trial_count(
    positions: DataFrame, history: SeriesTable, trials: int = TRIALS, seed: int = SEED
) -> DataFrame:
    """Split each portfolio's ``trials`` across its quoted ticker-list positions as ``n_trials``.

    A portfolio's (symbol, date) scenarios form one pool, so the allocation is a single multinomial
    draw weighted by each symbol's ``n_scenarios``. With few trials, a position can get zero.
    """
    quoted_positions = with_scenario_counts(positions, history)
    value_columns = quoted_positions.drop("portfolio_id", "symbol").columns
    rng_key = make_rng_key(seed, "pool", "portfolio_id")
    return (
        quoted_positions.repartition(
            estimate_task_count(positions.sparkSession), "portfolio_id"
        )
        .groupBy("portfolio_id")
        .agg(collect_sorted(struct("symbol", *value_columns)).alias("pool"))
        .withColumn(
            "n_trials",
            multinomial(trials_column(trials), col("pool.n_scenarios"), rng_key),
        )
        .select("portfolio_id", inline(arrays_zip("pool", "n_trials")))
        .select("portfolio_id", "pool.*", "n_trials")
    )


def symbol_risk(
    positions: DataFrame,
    history: SeriesTable,
    trials: int | None = TRIALS,
    seed: int = SEED,
) -> DataFrame:
    """Estimate each listed symbol's worst, most likely and best contribution under equal weights.

    Percentiles use the symbol's trials from :func:`trial_count`; symbols with none are omitted.
    Weighting preserves the order of returns, so each history is sorted once, not per portfolio.
    """

    def contribution_bp(return_pct: Column) -> Column:
        return to_basis_points(return_pct / col("n_symbols"))

    sorted_history = history.select(sort_non_null("returns").alias("ascending"))
    sorted_returns = col("ascending")
    if trials is None:
        exact_percentiles = sorted_history.select(
            size(sorted_returns).cast("long").alias("n_scenarios"),
            *(
                nearest_rank_percentile(sorted_returns, p).alias(name)
                for name, p in SCENARIO_BP_QUANTILES.items()
            ),
        )
        risk = exact_percentiles.lookup(positions).withColumns(
            {name: contribution_bp(col(name)) for name in SCENARIO_BP_QUANTILES}
        )
    else:
        rng_key = make_rng_key(seed, "symbol", "portfolio_id", "symbol")
        sampled_indexes = sample_percentile_indexes(
            col("n_scenarios"), col("n_trials"), rng_key, SCENARIO_BP_QUANTILES.values()
        )
        allocations = trial_count(positions, history, trials, seed).filter(
            "n_trials > 0"
        )
        percentiles = interpolate_percentiles(
            col("draws"), lambda index: contribution_bp(sorted_returns[index])
        )
        sampled = sorted_history.lookup(
            allocations.withColumn("draws", sampled_indexes)
        ).withColumn("cases", percentiles)
        risk = expand_case_columns(sampled).drop("ascending", "draws", "n_trials")
    return risk.withColumn("is_loser", is_losing(col("p50_bp")))


def portfolio_risk(
    portfolio_returns: DataFrame,
    trials: int | None = TRIALS,
    seed: int = SEED,
    keys: Sequence[str] = ("portfolio_id",),
) -> DataFrame:
    """Bootstrap each portfolio's worst, most likely and best one-day change from whole days."""
    sorted_changes = col("ascending")
    if trials is None:
        percentiles = array(
            *(
                nearest_rank_percentile(sorted_changes, p)
                for p in SCENARIO_BP_QUANTILES.values()
            )
        )
    else:
        rng_key = make_rng_key(seed, "portfolio", *keys)
        percentiles = bootstrap_percentiles(
            sorted_changes,
            trials_column(trials),
            rng_key,
            SCENARIO_BP_QUANTILES.values(),
        )
    return expand_case_columns(
        collect_sorted_changes(portfolio_returns, keys).withColumn("cases", percentiles)
    ).drop("ascending")


def trial_convergence(
    portfolio_returns: DataFrame,
    trial_counts: Sequence[int] = (1_000, 10_000, 100_000, 1_000_000),
    seed: int = SEED,
) -> DataFrame:
    """Compare the bootstrapped worst case with its asymptotic value at each of ``trial_counts``."""
    sorted_changes = col("ascending")
    rng_key = make_rng_key(seed, "convergence", "portfolio_id", "trials")
    return (
        collect_sorted_changes(portfolio_returns)
        .withColumn("trials", explode(array(*map(trials_column, trial_counts))))
        .select(
            "portfolio_id",
            "trials",
            nearest_rank_percentile(sorted_changes, WORST).alias("limit_bp"),
            bootstrap_percentiles(sorted_changes, col("trials"), rng_key, [WORST])[
                0
            ].alias("drawn_bp"),
        )
        .withColumn("error_bp", col("drawn_bp") - col("limit_bp"))
    )


def collect_sorted_changes(
    portfolio_returns: DataFrame, keys: Sequence[str] = ("portfolio_id",)
) -> DataFrame:
    """Collect each portfolio's ``n_dates`` daily changes into the sorted array ``ascending``."""
    return portfolio_returns.groupBy(*keys).agg(
        count("*").alias("n_dates"), collect_sorted("change_bp").alias("ascending")
    )


def expand_case_columns(df: DataFrame) -> DataFrame:
    """Split the array ``cases`` into the three percentile columns."""
    columns = {
        name: col("cases")[index] for index, name in enumerate(SCENARIO_BP_QUANTILES)
    }
    return df.withColumns(columns).drop("cases")


def trials_column(trials: int) -> Column:
    if trials < 1:
        raise ValueError(f"trials must be positive, not {trials}")
    return lit(trials).cast("long")
