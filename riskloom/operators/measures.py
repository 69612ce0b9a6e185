"""Risk measures computed from daily portfolio returns.

``daily_returns`` has one row per portfolio and complete date, with ``change_bp`` and
``total_amount``. Group size per portfolio is therefore bounded by the number of trading days.
Losses are reported as positive numbers.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    exists,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    log,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from riskloom.functions.arrays import array_mean, array_sum, evaluate_once, named_struct
from riskloom.functions.numeric import growth_factor
from riskloom.functions.quantiles import (
    SCENARIO_VALUE_QUANTILES,
    SCENARIO_BP_QUANTILES,
    WORST,
    nearest_rank_percentile,
    quantile_rank,
    sort_non_null,
    collect_sorted,
)
from riskloom.operators.resampling import collect_sorted_changes

CONFIDENCE_LEVELS = (95, 99)
TRADING_DAYS_PER_YEAR = 252
# The 95th percentiles of the standard normal and of chi-squared with one degree of freedom.
Z_SCORE_95 = 1.644854
CHI_SQUARED_95 = 3.841


def value_at_risk(
    daily_returns: DataFrame, confidence_levels: Sequence[float] = CONFIDENCE_LEVELS
) -> DataFrame:
    """Compute historical value at risk (VaR) and expected shortfall at each level, in percent."""
    return var_from_sorted_changes(
        collect_sorted_changes(daily_returns, ["portfolio_id", "total_amount"]),
        confidence_levels,
    )


def var_from_sorted_changes(
    sorted_changes: DataFrame, confidence_levels: Sequence[float]
) -> DataFrame:
    """:func:`value_at_risk` from the lowest of ``n_dates`` changes, in ``ascending`` order."""
    tails = [
        named_struct(
            confidence=lit(confidence),
            tail=F.slice(
                "ascending", 1, quantile_rank((100 - confidence) / 100, col("n_dates"))
            ),
        )
        for confidence in confidence_levels
    ]
    dollars_per_bp = col("total_amount") / 10000
    return (
        sorted_changes.select("*", inline(array(*tails)))
        .withColumn("var_bp", -array_max("tail"))
        .withColumn("shortfall_bp", 0 - array_mean(col("tail")))
        .select(
            "portfolio_id",
            "confidence",
            "n_dates",
            "var_bp",
            "shortfall_bp",
            (col("var_bp") * dollars_per_bp).alias("var_dollars"),
            (col("shortfall_bp") * dollars_per_bp).alias("shortfall_dollars"),
        )
    )


def parametric_var(daily_returns: DataFrame) -> DataFrame:
    """Compute normal and historical VaR, and the annualized return-to-risk ratio."""
    mean = col("mean_bp")
    stddev = col("stddev_bp")
    sorted_changes = col("ascending")
    has_variance = array_min(sorted_changes) < array_max(sorted_changes)
    return (
        daily_returns.groupBy("portfolio_id")
        .agg(
            count("*").alias("n_dates"),
            avg("change_bp").alias("mean_bp"),
            stddev_samp("change_bp").alias("stddev_bp"),
            collect_sorted("change_bp").alias("ascending"),
        )
        .filter("n_dates >= 2")
        .withColumns(
            {
                "normal_var_bp": Z_SCORE_95 * stddev - mean,
                "historical_var_bp": -nearest_rank_percentile(sorted_changes, WORST),
                "return_to_risk": when(
                    has_variance, math.sqrt(TRADING_DAYS_PER_YEAR) * mean / stddev
                ),
            }
        )
        .drop("ascending")
    )


def age_weighted_var(daily_returns: DataFrame, decay: float = 0.98) -> DataFrame:
    """Compute the scenario percentiles, weighting each day ``decay`` times the following day."""
    n_dates = size("changes")

    def with_age_weight(change_bp: Column, day_idx: Column) -> Column:
        return named_struct(
            change_bp=change_bp, mass=F.pow(lit(decay), n_dates - 1 - day_idx)
        )

    def scan_cumulative_weights(sorted_changes: Column, total_weight: Column) -> Column:
        def accumulate(acc: Column, observation: Column) -> Column:
            percentiles = {
                name: when(
                    acc.mass < p * total_weight, observation.change_bp
                ).otherwise(acc[name])
                for name, p in SCENARIO_BP_QUANTILES.items()
            }
            return named_struct(mass=acc.mass + observation.mass, **percentiles)

        initial_state = named_struct(
            mass=lit(0.0),
            **dict.fromkeys(SCENARIO_BP_QUANTILES, sorted_changes[0].change_bp),
        )
        return aggregate(sorted_changes, initial_state, accumulate)

    def compute_weighted_percentiles(sorted_changes: Column) -> Column:
        return evaluate_once(
            array_sum(sorted_changes.mass),
            lambda total: scan_cumulative_weights(sorted_changes, total),
        )

    return (
        _pack_daily_changes(daily_returns)
        .withColumn(
            "cases",
            evaluate_once(
                sort_array(transform("changes", with_age_weight)),
                compute_weighted_percentiles,
            ),
        )
        .withColumn("n_dates", n_dates.cast("long"))
        .select(
            "portfolio_id",
            "n_dates",
            *(f"cases.{name}" for name in SCENARIO_BP_QUANTILES),
        )
    )


def volatility_scaled_var(daily_returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute VaR after rescaling each return from that day's volatility to the latest volatility.

    Variance is an EWMA of squared returns (Hull and White, Journal of Risk, 1998).
    A single pass tracks both the variance and the lowest standardized returns seen so far.
    """
    changes = col("changes")

    def update_state(state: Column, change: Column) -> Column:
        variance = state["variance"]
        lower_tail = state["lowest"]
        standardized = try_divide(change, sqrt(variance))
        updated_tail = F.slice(
            sort_array(array_append(lower_tail, standardized)), 1, size(lower_tail)
        )
        return named_struct(
            variance=decay * variance + (1 - decay) * change * change,
            lowest=when(
                standardized < element_at(lower_tail, -1), updated_tail
            ).otherwise(lower_tail),
        )

    initial_state = named_struct(
        variance=array_mean(transform(changes, lambda change: F.pow(change, 2))),
        lowest=array_repeat(lit(math.inf), quantile_rank(WORST, size(changes))),
    )
    volatility = sqrt("end.variance")
    return (
        _pack_daily_changes(daily_returns)
        .filter(exists(changes, lambda change: change != 0))
        .withColumn("end", aggregate(changes, initial_state, update_state))
        .select(
            "portfolio_id",
            size(changes).cast("long").alias("n_dates"),
            volatility.alias("volatility_bp"),
            (0 - array_max("end.lowest") * volatility).alias("var_bp"),
        )
    )


def multi_day_risk(daily_returns: DataFrame, horizon: int = 10) -> DataFrame:
    """Compute the scenario values in dollars from all overlapping ``horizon``-day windows."""
    factors = col("factors")
    end_values = transform(
        sequence(lit(0), size(factors) - horizon),
        lambda start_idx: math.prod(
            (factors[start_idx + offset] for offset in range(horizon)),
            start=col("total_amount"),
        ),
    )
    return (
        _pack_daily_changes(daily_returns)
        .filter(size("changes") >= horizon)
        .withColumn("factors", transform("changes", lambda bp: growth_factor(bp / 100)))
        .withColumn("ascending", sort_non_null(end_values))
        .select(
            "portfolio_id",
            size("ascending").cast("long").alias("n_stretches"),
            *(
                nearest_rank_percentile(col("ascending"), p).alias(name)
                for name, p in SCENARIO_VALUE_QUANTILES.items()
            ),
        )
    )


def rolling_var(daily_returns: DataFrame, window: int = 250) -> DataFrame:
    """Compute each date's worst-case return from the previous ``window`` dates and flag breaches.

    Consecutive windows mostly overlap. The overlap is sorted once per block of dates, and each
    date merges in only the few returns at the two edges of its window.
    """
    rank = math.ceil(window * Fraction(str(WORST)))
    block_size = math.isqrt(window)
    block_starts = sequence(lit(window + 1), size("dates"), lit(block_size))
    block_start = col("first")
    block_changes = col("span")
    offset = col("offset")
    overlap = F.slice(block_changes, block_size, window - block_size + 1)
    edges = F.slice(block_changes, offset + 1, block_size - 1 - offset), F.slice(
        block_changes, window + 1, offset
    )
    return (
        _pack_daily_changes(daily_returns)
        .filter(size("dates") > window)
        .withColumn("changes", array_compact("changes"))
        .withColumn("first", explode(block_starts))
        .select(
            "portfolio_id",
            F.slice("dates", block_start, block_size).alias("dates"),
            F.slice("changes", block_start - window, window + block_size).alias("span"),
        )
        .withColumn("lowest", F.slice(sort_array(overlap), 1, rank))
        .select("*", posexplode("dates").alias("offset", "trade_date"))
        .select(
            "portfolio_id",
            "trade_date",
            element_at(sort_array(concat("lowest", *edges)), rank).alias("worst_bp"),
            block_changes[offset + window].alias("change_bp"),
        )
        .withColumn("breach", col("change_bp") < col("worst_bp"))
    )


def var_backtest(var_forecasts: DataFrame) -> DataFrame:
    """Run Kupiec's test of whether :func:`rolling_var` breaches occur at the expected rate."""
    previous_breach = lag("breach").over(
        Window.partitionBy("portfolio_id").orderBy("trade_date")
    )
    n_tests = col("n_tests")
    n_breaches = col("n_breaches")

    def log_likelihood_ratio_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (expected_rate * n_tests))
        ).otherwise(0.0)

    statistic = 2 * (
        log_likelihood_ratio_term(n_breaches, WORST)
        + log_likelihood_ratio_term(n_tests - n_breaches, 1 - WORST)
    )
    return (
        var_forecasts.withColumn("repeat", col("breach") & previous_breach)
        .groupBy("portfolio_id")
        .agg(
            count("*").alias("n_tests"),
            count_if("breach").alias("n_breaches"),
            count_if("repeat").alias("n_repeats"),
        )
        .withColumn("statistic", F.round(statistic, 6))
        .withColumn("rejected", col("statistic") > CHI_SQUARED_95)
    )


def max_drawdown(daily_returns: DataFrame) -> DataFrame:
    """Compute each portfolio's maximum drawdown of summed returns, with peak, trough and recovery.

    Every date at the running peak starts a new drawdown episode, so an episode's recovery date is
    the start of the next one.
    """
    portfolio_window = Window.partitionBy("portfolio_id")
    running_window = portfolio_window.orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative_bp = col("level")
    drawdown = col("depth")
    episodes = (
        daily_returns.select(
            "portfolio_id",
            "trade_date",
            F.sum("change_bp").over(running_window).alias("level"),
        )
        .withColumn(
            "depth",
            cumulative_bp - greatest(F.max(cumulative_bp).over(running_window), lit(0)),
        )
        .withColumn(
            "peak_date",
            F.max(when(drawdown == 0, col("trade_date"))).over(running_window),
        )
        .groupBy("portfolio_id", "peak_date")
        .agg(
            F.min(named_struct(depth=drawdown, trough_date=col("trade_date"))).alias(
                "trough"
            )
        )
        .withColumn(
            "recovery_date",
            lead("peak_date").over(portfolio_window.orderBy("peak_date")),
        )
    )
    worst_episode = F.min(
        struct("trough.depth", "trough.trough_date", "peak_date", "recovery_date")
    )
    episode = col("spell")
    return (
        episodes.groupBy("portfolio_id")
        .agg(worst_episode.alias("spell"))
        .select(
            "portfolio_id",
            (-episode["depth"]).alias("drawdown_bp"),
            *(
                when(episode["depth"] < 0, episode[name]).alias(name)
                for name in ("peak_date", "trough_date", "recovery_date")
            ),
        )
    )


def _pack_daily_changes(daily_returns: DataFrame) -> DataFrame:
    """Collect each portfolio's ``dates`` and ``changes`` into parallel arrays sorted by date."""
    # Two primitive arrays are much smaller to shuffle or sort than one array of structs.
    dates = collect_list(when(col("change_bp").isNotNull(), col("trade_date")))
    pairs = arrays_zip(dates.alias("dates"), collect_list("change_bp").alias("changes"))
    return (
        daily_returns.groupBy("portfolio_id", "total_amount")
        .agg(sort_array(pairs).alias("days"))
        .select("portfolio_id", "total_amount", "days.dates", "days.changes")
    )
