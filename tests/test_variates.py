"""Test that keyed random variates follow their target distributions."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from riskloom.functions import variates

SAMPLE_SIZE = 200_000


def draw_samples(spark, variate_expr, size=SAMPLE_SIZE):
    keyed_df = spark.range(size).withColumn(
        "key", variates.make_rng_key(1, "test", "id")
    )
    return np.array(keyed_df.select(variate_expr).toArrow()[0].to_pylist())


def assert_same_distribution(actual, expected):
    """Apply a two-sample Kolmogorov-Smirnov test at a significance level of about 1e-4."""
    points = np.union1d(actual, expected)
    ecdfs = [
        np.sort(sample).searchsorted(points, "right") / len(sample)
        for sample in (actual, expected)
    ]
    assert np.abs(ecdfs[0] - ecdfs[1]).max() < 2.2 * np.sqrt(
        1 / len(actual) + 1 / len(expected)
    )


def test_normal(spark):
    actual = draw_samples(spark, variates.normal(col("key")))
    assert_same_distribution(
        actual, np.random.default_rng(0).standard_normal(SAMPLE_SIZE)
    )


@pytest.mark.parametrize("n_draws", [5, 1_000_000])
def test_multinomial(spark, n_draws):
    counts = variates.multinomial(lit(n_draws), lit([1, 300, 699]), col("key"))
    actual = draw_samples(spark, counts, 20_000)
    assert (actual.sum(axis=1) == n_draws).all()
    for column, probability in zip(actual.T, [0.001, 0.3, 0.699], strict=True):
        assert_same_distribution(
            column, np.random.default_rng(0).binomial(n_draws, probability, SAMPLE_SIZE)
        )


@pytest.mark.parametrize("shape", [1, 2, 5, 50_000])
def test_gamma(spark, shape):
    actual = draw_samples(spark, variates.gamma(lit(shape), col("key")))
    assert_same_distribution(
        actual, np.random.default_rng(0).gamma(shape, size=SAMPLE_SIZE)
    )


@pytest.mark.parametrize("n_draws", [1, 2, 7, 60, 1000])
def test_bootstrap_percentiles_match_explicit_resampling(spark, n_draws):
    values = [value**2 for value in range(40)]
    probabilities = [0.05, 0.5, 0.95]
    n_trials = 20_000
    args = lit(values), lit(n_draws), col("key"), probabilities
    percentiles = variates.bootstrap_percentiles(*args)
    actual = draw_samples(spark, percentiles, n_trials).T
    samples = np.random.default_rng(0).choice(values, (n_trials, n_draws))
    expected = np.quantile(samples, probabilities, axis=1)

    assert (np.diff(actual, axis=0) >= 0).all()
    for coefficients in ([1, 0, 0], [0, 1, 0], [0, 0, 1], [-1, 0, 1]):
        assert_same_distribution(
            (coefficients @ actual).round(6), (coefficients @ expected).round(6)
        )
