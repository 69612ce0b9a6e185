"""Exact percentiles of daily values per symbol or portfolio.

Each group has at most one value per date, so it fits in a sorted array regardless of table size.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    ceil,
    collect_list,
    element_at,
    floor,
    size,
    sort_array,
)

# Quantiles for the worst-case, most likely and best-case scenarios.
WORST, LIKELY, BEST = 0.05, 0.5, 0.95
SCENARIO_BP_QUANTILES = {"p05_bp": WORST, "p50_bp": LIKELY, "p95_bp": BEST}
SCENARIO_VALUE_QUANTILES = {
    "worst_value": WORST,
    "likely_value": LIKELY,
    "best_value": BEST,
}


def collect_sorted(value: Column | str) -> Column:
    """Aggregate a group's non-null values into an array sorted in ascending order."""
    return sort_array(collect_list(value))


def sort_non_null(values: Column | str) -> Column:
    """Drop nulls from an array and sort it ascending. Spark sorts much faster without nulls."""
    return sort_array(array_compact(values))


def quantile_rank(p: float, count: Column) -> Column:
    """Compute ``ceil(p * count)`` exactly, even if ``p`` has no exact binary representation."""
    ratio = Fraction(p).limit_denominator()
    return ceil(count.cast("long") * ratio.numerator / ratio.denominator).cast("int")


def nearest_rank_percentile(sorted_values: Column, p: float) -> Column:
    """Return the ``ceil(p * n)``-th smallest of ``n`` values sorted in ascending order.

    The bootstrap estimate of percentile ``p`` converges to this value as the sample size grows.
    """
    return element_at(sorted_values, quantile_rank(p, size(sorted_values)))


def lower_tail_values(sorted_values: Column, p: float) -> Column:
    """Return the ``ceil(p * n)`` smallest of ``n`` values sorted in ascending order."""
    return F.slice(sorted_values, 1, quantile_rank(p, size(sorted_values)))


def median_of_sorted(sorted_values: Column) -> Column:
    """Return the median of a sorted array, averaging the two middle values for an even count."""
    count = size(sorted_values)
    return (sorted_values[floor((count - 1) / 2)] + sorted_values[floor(count / 2)]) / 2
