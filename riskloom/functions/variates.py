"""Deterministic random variates computed as pure functions of a key.

Spark's ``rand`` and ``sample`` depend on partitioning and row order. These functions depend only on
the key, so results are reproducible across task retries, input orderings and clusters.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    arrow_udf,
    ceil,
    cos,
    flatten,
    floor,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    transform,
    when,
    xxhash64,
)

from riskloom.functions.arrays import array_sum, evaluate_once, named_struct


def make_rng_key(seed: int, namespace: str, *id_cols: Column | str) -> Column:
    """Build a per-row RNG key. Different namespaces give independent draws from the same seed."""
    return xxhash64(lit(seed).cast("long"), lit(namespace), *id_cols)


def uniform(key: Column, stream: int = 0) -> Column:
    """Sample uniformly from the open interval (0, 1). Each stream of a key is independent."""
    return (shiftrightunsigned(xxhash64(key, lit(stream)), 12) + 0.5) / 2.0**52


def normal(key: Column) -> Column:
    """Sample a standard normal variate using the Box-Muller transform."""
    return sqrt(log(uniform(key, 1)) * -2) * cos(uniform(key, 2) * math.tau)


def gamma(shape: Column, key: Column) -> Column:
    """Sample a gamma variate with scale 1 and integer shape (a sum of ``shape`` exponentials).

    Exact for shapes 0 and 1. Larger shapes use the Wilson-Hilferty approximation, whose CDF is
    within ``0.008 / shape`` of the exact CDF.
    """
    variance = 1 / (shape * 9.0)
    approximation = shape * F.pow(1 - variance + normal(key) * sqrt(variance), 3)
    return (
        when(shape == 0, 0.0)
        .when(shape == 1, -log(uniform(key)))
        .otherwise(F.abs(approximation))
    )


def multinomial(n_draws: Column, weights: Column, key: Column) -> Column:
    """Sample multinomial counts for an array of ``weights``. The counts sum exactly to ``n_draws``.

    Spark has no built-in equivalent, so this uses a NumPy generator reseeded with each row's key.
    """

    @arrow_udf("array<long>")
    def sample_counts(
        keys: pa.Array, totals: pa.Array, weight_lists: pa.Array
    ) -> pa.Array:
        offsets = np.append(0, weight_lists.value_lengths().to_numpy().cumsum())
        weights_by_row = np.split(weight_lists.flatten().to_numpy(), offsets[1:-1])
        rng = np.random.Generator(np.random.Philox(0))
        samples = []
        initial_state = rng.bit_generator.state
        for row_key, total, row_weights in zip(
            keys.tolist(), totals.tolist(), weights_by_row, strict=True
        ):
            initial_state["state"]["key"][0] = row_key % 2**64
            rng.bit_generator.state = initial_state
            samples.append(rng.multinomial(total, row_weights / row_weights.sum()))
        return pa.ListArray.from_arrays(offsets, np.concatenate(samples))

    return sample_counts(key, n_draws, weights)


def sample_percentile_indexes(
    n_values: Column, n_draws: Column, key: Column, probabilities: Iterable[float]
) -> Column:
    """Sample the two order statistics that bracket each percentile of a bootstrap sample.

    The sample consists of ``n_draws`` uniform draws from ``n_values`` sorted values. Returns one
    struct per percentile with the two draws' ``indexes`` and the interpolation ``fraction``.

    The other draws are never generated. Uniform order statistics are normalized cumulative sums of
    exponential spacings (Devroye, Non-Uniform Random Variate Generation, V.3), and a sum of
    consecutive spacings is a single gamma variate. The result is therefore distributed as if the
    full sample had been drawn and sorted, at a cost independent of ``n_draws``.
    """
    positions = transform(lit(list(probabilities)), lambda p: p * (n_draws - 1) + 1)

    def get_adjacent_ranks(position: Column) -> Column:
        return array(floor(position), ceil(position))

    def sample_spacings(ranks: Column) -> Column:
        return transform(
            sequence(lit(1), size(ranks) - 1),
            lambda i: gamma(ranks[i] - ranks[i - 1], xxhash64(key, i)),
        )

    def build_brackets(ranks: Column, spacings: Column) -> Column:
        def rank_to_index(rank: Column) -> Column:
            cumulative_sum = array_sum(
                F.slice(spacings, 1, array_position(ranks, rank) - 1)
            )
            return least(
                floor(cumulative_sum / array_sum(spacings) * n_values), n_values - 1
            )

        def build_bracket(position: Column) -> Column:
            return named_struct(
                indexes=transform(get_adjacent_ranks(position), rank_to_index),
                fraction=position % 1,
            )

        return transform(positions, build_bracket)

    boundary_ranks = array(lit(0), n_draws + 1)
    required_ranks = sort_array(
        array_union(flatten(transform(positions, get_adjacent_ranks)), boundary_ranks)
    )
    return evaluate_once(
        required_ranks,
        lambda ranks: evaluate_once(
            sample_spacings(ranks), lambda spacings: build_brackets(ranks, spacings)
        ),
    )


def interpolate_percentiles(
    brackets: Column, value_at: Callable[[Column], Column]
) -> Column:
    """Linearly interpolate percentiles from the output of :func:`sample_percentile_indexes`.

    ``value_at`` maps an index to its value.
    """

    def interpolate(bracket: Column) -> Column:
        low, high = (value_at(bracket["indexes"][i]).cast("double") for i in (0, 1))
        return low + bracket["fraction"] * (high - low)

    return transform(brackets, interpolate)


def bootstrap_percentiles(
    sorted_values: Column, n_draws: Column, key: Column, probabilities: Iterable[float]
) -> Column:
    """Return interpolated percentiles of ``n_draws`` draws with replacement from a sorted array."""
    brackets = sample_percentile_indexes(
        size(sorted_values), n_draws, key, probabilities
    )
    return interpolate_percentiles(brackets, lambda index: sorted_values[index])
