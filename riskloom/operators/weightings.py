"""Each portfolio's worst, most likely and best case under several sets of weights in one pass.

Daily returns are aggregated and sorted in the task that holds the portfolio's series, so only the
quantiles are emitted. Portfolios with too many positions for one task use a distributed path.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    posexplode,
    size,
    unix_date,
    when,
)

from riskloom.functions.numeric import to_basis_points
from riskloom.functions.quantiles import (
    SCENARIO_BP_QUANTILES,
    nearest_rank_percentile,
    collect_sorted,
)
from riskloom.models.matrices import (
    as_lists,
    flatten_lists,
    map_groups,
    align_to_calendar,
)
from riskloom.operators.book import Book
from riskloom.operators.scenarios import filter_complete_dates

#: An inclusive (start, end) range in days since 1970-01-01.
DayRange = tuple[int, int]
ALL_DAYS: DayRange = (-(2**31), 2**31 - 1)


def cases_by_weighting(
    book: Book, date_ranges: Sequence[DayRange], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the worst, most likely and best case for each portfolio and ``weighting``.

    Weighting K applies ``weight_K`` to the complete dates in the K-th date range. The result also
    includes their count, ``n_dates``, and ``passthrough_cols``, which must be constant within a
    portfolio. Weightings with no dates or all-null weights produce no row.
    """
    keys = ["portfolio_id", *passthrough_cols]
    narrow_book, wide_book = book.split_by_width()
    cases = _compute_cases_in_task(narrow_book, date_ranges, keys)
    if wide_book is not None:
        cases = cases.unionByName(
            _compute_cases_distributed(wide_book, date_ranges, keys)
        )
    # Rounding is monotonic, so only the selected quantiles need to be rounded.
    return cases.withColumns(
        {name: to_basis_points(col(name)) for name in SCENARIO_BP_QUANTILES}
    )


def _compute_cases_in_task(
    book: Book, date_ranges: Sequence[DayRange], keys: list[str]
) -> DataFrame:
    weight_cols = [f"weight_{k}" for k in range(len(date_ranges))]
    start_days, end_days = np.array(date_ranges).T[:, :, None]
    quantile_ratios = [
        Fraction(p).limit_denominator().as_integer_ratio()
        for p in SCENARIO_BP_QUANTILES.values()
    ]
    numerators, denominators = np.array(quantile_ratios).T

    def compute_batch(batch: pa.RecordBatch, portfolio_slices: list[slice]) -> dict:
        calendar = np.unique(flatten_lists(batch["dates"]))
        returns = align_to_calendar(batch, calendar, "returns", 0.0)
        counts = align_to_calendar(batch, calendar, "counts", 0.0)
        weights = np.array(
            [batch[name].to_numpy(zero_copy_only=False) for name in weight_cols]
        )
        n_symbols = batch["n_symbols"].to_numpy()
        has_weight = ~np.isnan(weights)
        in_range = (start_days <= calendar) & (calendar <= end_days)
        n_dates = np.zeros((len(portfolio_slices), len(weight_cols)), dtype=np.int64)
        cases = np.zeros((len(SCENARIO_BP_QUANTILES), *n_dates.shape))
        for i, rows in enumerate(portfolio_slices):
            is_complete = counts[rows].sum(axis=0) >= n_symbols[rows.start]
            is_valid = in_range & is_complete & has_weight[:, rows.start, None]
            sorted_returns = np.sort(
                np.where(is_valid, weights[:, rows] @ returns[rows], np.inf)
            )
            n_dates[i] = is_valid.sum(axis=1)
            quantile_indices = (n_dates[i, :, None] * numerators - 1) // denominators
            cases[:, i] = np.take_along_axis(sorted_returns, quantile_indices, axis=1).T
        start_offsets = pa.array([rows.start for rows in portfolio_slices])
        result_cols = zip(
            ["n_dates", *SCENARIO_BP_QUANTILES],
            map(as_lists, [n_dates, *cases]),
            strict=True,
        )
        return {key: batch[key].take(start_offsets) for key in keys} | dict(result_cols)

    series = book.with_small_counts().series_by_portfolio()
    series = series.select(
        *keys, "n_symbols", *weight_cols, "dates", "returns", "counts"
    )
    array_fields = [
        "n_dates array<long>",
        *(f"{name} array<double>" for name in SCENARIO_BP_QUANTILES),
    ]
    schema = ", ".join([*map(" ".join, series.select(*keys).dtypes), *array_fields])
    return (
        map_groups(series, ["portfolio_id"], compute_batch, schema)
        .select(
            *keys,
            posexplode(arrays_zip("n_dates", *SCENARIO_BP_QUANTILES)).alias(
                "weighting", "cases"
            ),
        )
        .select(*keys, "weighting", "cases.*")
        .filter("n_dates > 0")
    )


def _compute_cases_distributed(
    book: Book, date_ranges: Sequence[DayRange], keys: list[str]
) -> DataFrame:
    epoch_day = unix_date("trade_date")
    sorted_returns = col("ascending")
    weighted_returns = {
        f"pct_{k}": col(f"weight_{k}") * col("return_pct")
        for k in range(len(date_ranges))
    }
    sorted_arrays = (
        collect_sorted(when(epoch_day.between(*date_range), col(name)))
        for name, date_range in zip(weighted_returns, date_ranges, strict=True)
    )
    return (
        filter_complete_dates(book.sum_by_date(**weighted_returns))
        .groupBy("portfolio_id")
        .agg(array(*sorted_arrays).alias("ranked"))
        .join(book.positions.select(*keys).distinct(), "portfolio_id")
        .select(*keys, posexplode("ranked").alias("weighting", "ascending"))
        .withColumn("n_dates", size(sorted_returns).cast("long"))
        .filter("n_dates > 0")
        .withColumns(
            {
                name: nearest_rank_percentile(sorted_returns, p)
                for name, p in SCENARIO_BP_QUANTILES.items()
            }
        )
        .drop("ascending")
    )
