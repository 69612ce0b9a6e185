"""Arithmetic on prices, returns and monetary amounts.

Column name suffixes indicate the unit: ``_pct`` is percent and ``_bp`` is basis points (hundredths
of a percent).
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, floor, greatest, lit, try_divide, when

# Prevents floating-point error from rounding up a whole number of basis points: 0.07 * 100 > 7.
BP_TOLERANCE = 1e-6


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null.

    Uses plain comparisons to allow predicate pushdown.
    """
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Check whether a value is finite and greater than zero."""
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    return when(F.abs(value.cast("double")) < math.inf, value)


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percent change from ``previous``, or null if ``previous`` is zero."""
    return (try_divide(value, previous) - 1) * 100


def growth_factor(return_pct: Column) -> Column:
    """Convert a percent return to a growth factor, floored at zero as losses cannot exceed 100%."""
    return greatest(lit(0.0), 1 + return_pct / 100)


def to_basis_points(return_pct: Column) -> Column:
    """Convert a percent return to whole basis points, rounding up."""
    return ceil(return_pct * 100 - BP_TOLERANCE)


def holding_value(total_amount: Column, change_bp: Column) -> Column:
    """Return an investment's value after a change in basis points, rounded to whole dollars.

    Ties round toward positive infinity, including for losses.
    """
    return total_amount + floor(total_amount.cast("double") * change_bp / 10000 + 0.5)


def is_losing(median: Column) -> Column:
    """Check whether a symbol's median daily return is a loss. Zero counts as a loss."""
    return median <= 0


def has_majority_up_days(n_up: Column, n_dates: Column) -> Column:
    """Check whether a symbol rose on more than half its days, implying a positive median return."""
    return n_up * 2 > n_dates
