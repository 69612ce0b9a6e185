"""Principal component factors of daily market returns.

The factors are the leading eigenvectors of the dates-by-dates Gram matrix. That matrix is never
materialised: in each pass, tasks multiply it by a block of vectors, summing over symbols, and the
product gives the next block (block Krylov iteration; Musco and Musco, NeurIPS 2015).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, col, posexplode, size

from riskloom.models.matrices import (
    as_lists,
    build_calendar,
    map_slices,
    align_to_calendar,
    sum_slices,
)
from riskloom.operators.returns import clip_returns
from riskloom.operators.series import pack
from riskloom.workspace import checkpoint

_BLOCK_WIDTH = 128
# Iteration stops once the relative gain in explained variance from a pass falls below this.
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class ReturnFactors:
    """``scores`` has a row per factor and date, ``loadings`` one per symbol and factor."""

    scores: DataFrame
    loadings: DataFrame


def filter_non_constant_series(packed: DataFrame, min_dates: int) -> DataFrame:
    """Keep the series that have at least ``min_dates`` returns and are not constant."""
    is_non_constant = array_min("returns") < array_max("returns")
    return packed.filter((size("returns") >= min_dates) & is_non_constant)


def compute_principal_factors(
    packed: DataFrame,
    standardise: Callable[[pa.RecordBatch], np.ndarray],
    n_dates: int,
    n_factors: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the explained variance ratios, largest first, and the factors as unit-norm columns.

    ``standardise`` converts a batch of ``packed`` to a symbols-by-dates matrix with no missing
    values. If ``n_factors`` is omitted, every factor above the noise threshold is returned.
    """
    basis = products = np.empty((n_dates, 0))
    product = np.random.default_rng(0).standard_normal((n_dates, _BLOCK_WIDTH))
    prev_explained = 0.0
    while (block := _orthonormalise_against(product, basis)).size:
        product, sum_squares, n_symbols = _multiply_by_gram_matrix(
            packed, standardise, block
        )
        basis = np.hstack([basis, block])
        products = np.hstack([products, product])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        variance_ratios = np.maximum(eigenvalues[::-1], 0) / (sum_squares or 1)
        variance_ratios = variance_ratios[
            : n_factors
            or _count_significant_factors(variance_ratios, n_symbols, n_dates)
        ]
        if variance_ratios.sum() <= (1 + _CONVERGENCE_TOLERANCE) * prev_explained:
            break
        prev_explained = variance_ratios.sum()
    factors = basis @ eigenvectors[:, ::-1][:, : len(variance_ratios)]
    return variance_ratios, factors * np.sign(
        factors[np.abs(factors).argmax(axis=0), range(len(variance_ratios))]
    )


def _multiply_by_gram_matrix(
    packed: DataFrame,
    standardise: Callable[[pa.RecordBatch], np.ndarray],
    block: np.ndarray,
) -> tuple[np.ndarray, float, float]:
    """Return the Gram matrix times ``block``, the total sum of squares and the symbol count."""

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        matrix = standardise(batch)
        totals = np.tile([(matrix**2).sum(), len(matrix)], (len(block), 1))
        return np.hstack([matrix.T @ (matrix @ block), totals]).T

    sums = sum_slices(packed, compute_partial_sums).T
    return sums[:, :-2], *sums[0, -2:]


def _orthonormalise_against(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise ``vectors`` against an orthonormal basis, dropping dependent directions."""
    directions, singular_values, _ = np.linalg.svd(
        vectors - basis @ (basis.T @ vectors), full_matrices=False
    )
    directions = directions[:, singular_values > 1e-8 * np.linalg.norm(vectors)]
    return directions - basis @ (basis.T @ directions)


def _count_significant_factors(
    variance_ratios: np.ndarray, n_symbols: float, n_dates: int
) -> int:
    """Count the factors that explain more variance than pure noise would, with a minimum of one.

    The threshold is the upper edge of the Marchenko-Pastur law, with a margin for fat tails.
    """
    upper_edge = (n_symbols**-0.5 + n_dates**-0.5) ** 2
    return max(int((variance_ratios > 1.2 * upper_edge).sum()), 1)


def return_factors(
    returns: DataFrame, n_factors: int = 3, min_dates: int = 60
) -> ReturnFactors:
    """Fit the top ``n_factors`` principal components of all symbols' standardised daily returns."""
    spark = returns.sparkSession
    scores_schema = (
        "factor_no int, trade_date date, score double, explained_share double"
    )
    packed = checkpoint(
        filter_non_constant_series(
            pack(clip_returns(returns), ["symbol"], returns="return_pct"), min_dates
        )
    )
    calendar = build_calendar(packed)
    if not calendar.size:
        empty_loadings = spark.createDataFrame(
            [], "symbol string, factor_no int, loading double"
        )
        return ReturnFactors(spark.createDataFrame([], scores_schema), empty_loadings)

    def standardise(batch: pa.RecordBatch) -> np.ndarray:
        matrix = align_to_calendar(batch, calendar)
        matrix -= np.nanmean(matrix, axis=1, keepdims=True)
        return np.nan_to_num(matrix / np.nanstd(matrix, axis=1, ddof=1, keepdims=True))

    variance_ratios, factors = compute_principal_factors(
        packed, standardise, len(calendar), n_factors
    )
    scores = pa.table(
        {
            "factor_no": np.repeat(
                np.arange(1, n_factors + 1, dtype=np.int32), len(calendar)
            ),
            "trade_date": pa.array(np.tile(calendar, n_factors), pa.date32()),
            "score": factors.T.ravel(),
            "explained_share": np.repeat(variance_ratios, len(calendar)),
        }
    )
    loadings = (
        map_slices(
            packed,
            lambda batch: dict(
                symbol=batch["symbol"], each=as_lists(standardise(batch) @ factors)
            ),
            "symbol string, each array<double>",
        )
        .select("symbol", posexplode("each").alias("factor_no", "loading"))
        .withColumn("factor_no", col("factor_no") + 1)
    )
    return ReturnFactors(spark.createDataFrame(scores, scores_schema), loadings)
