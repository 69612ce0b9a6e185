"""Test that resampled results are reproducible and within sampling error of brute-force values."""

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from riskloom.functions.quantiles import SCENARIO_BP_QUANTILES
from riskloom.operators.outcomes import OUTCOMES
from riskloom.plans.catalog import get_named_queries
from tests.compare import (
    assert_same_rows,
    load_held_changes,
    is_near_percentile,
    nearest_rank,
    load_returns_by_symbol,
    to_sorted_rows,
    select,
    load_ticker_lists,
)
from tests.market import edge_case_tables, write_tables

N_TRIALS = 1_000_000


def to_basis_points(percent):
    return np.ceil(100 * np.asarray(percent) - 1e-6)


def assert_uniform_draws(draws):
    for _, group in draws.to_pandas().groupby("portfolio_id"):
        expected = N_TRIALS / len(group)
        chi_squared = ((group.n_draws - expected) ** 2 / expected).sum()
        assert (group.n_trials == group.n_draws.sum()).all()
        assert group.n_draws.sum() == N_TRIALS
        assert abs(chi_squared - len(group)) < 5 * math.sqrt(2 * len(group)) + 20


@pytest.mark.query("rebalanced_outcomes")
def test_rebalanced_outcomes(result, data_dir):
    returns = load_returns_by_symbol(data_dir)
    ticker_lists = load_ticker_lists(data_dir)
    portfolios_with_outcomes = select(
        data_dir, "SELECT portfolio_id, total_amount FROM rebalanced_cases"
    )
    totals = dict(to_sorted_rows(portfolios_with_outcomes))
    complete_dates_sql = "SELECT portfolio_id, list(trade_date) FROM listed_days WHERE n_rows >= n_symbols"
    complete_dates = dict(
        to_sorted_rows(select(data_dir, f"{complete_dates_sql} GROUP BY ALL"))
    )
    expected_keys = [
        (portfolio_id, outcome) for portfolio_id in totals for outcome in OUTCOMES
    ]
    assert_same_rows(result.select(["portfolio_id", "outcome"]), expected_keys)

    for portfolio_id, outcome, losers, change_bp, value in to_sorted_rows(result):
        held_returns = returns[ticker_lists[portfolio_id]]
        n_symbols = held_returns.shape[1]
        n_losers = len(losers)
        losing_fraction = (to_basis_points(held_returns / n_symbols) <= 0).sum(
            axis=0
        ) / held_returns.count()
        is_borderline = abs(losing_fraction - 0.5) <= 3 / np.sqrt(
            N_TRIALS * held_returns.count() / held_returns.count().sum()
        )
        is_loser = held_returns.columns.isin(losers)
        assert losers == sorted(losers)
        assert (is_borderline | (is_loser == (losing_fraction > 0.5))).all()

        gainer_weight = (1 - n_losers / (2 * n_symbols)) / max(n_symbols - n_losers, 1)
        weights = np.where(is_loser, 1 / (2 * n_symbols), gainer_weight)
        daily_changes = to_basis_points(
            held_returns.loc[complete_dates[portfolio_id]].fillna(0) @ weights
        )
        p = dict(zip(OUTCOMES, SCENARIO_BP_QUANTILES.values(), strict=True))[outcome]
        assert is_near_percentile(change_bp, daily_changes, p, 0.003)
        assert value == totals[portfolio_id] + math.floor(
            totals[portfolio_id] * change_bp / 10000 + 0.5
        )


@pytest.mark.query("symbol_risk")
def test_symbol_risk(result, data_dir):
    returns = load_returns_by_symbol(data_dir)
    ticker_lists = load_ticker_lists(data_dir)
    counts_sql = (
        "SELECT portfolio_id, symbol, count(*) FROM listed JOIN returns USING (symbol)"
    )
    assert_same_rows(
        result.select(range(3)), select(data_dir, f"{counts_sql} GROUP BY ALL")
    )
    total_scenarios = result.to_pandas().groupby("portfolio_id").n_scenarios.sum()
    for row in result.to_pylist():
        scenarios = to_basis_points(
            returns[row["symbol"]].dropna() / len(ticker_lists[row["portfolio_id"]])
        )
        tolerance = 3 / math.sqrt(
            N_TRIALS * len(scenarios) / total_scenarios[row["portfolio_id"]]
        )
        assert all(
            is_near_percentile(row[column], scenarios, p, tolerance)
            for column, p in SCENARIO_BP_QUANTILES.items()
        )
        assert row["is_loser"] == (row["p50_bp"] <= 0)


def test_symbol_risk_omits_unsampled_symbols(spark, sample_dir):
    risk_pdf, trial_counts_pdf = (
        get_named_queries()[query](spark, sample_dir, trials=5).toPandas()
        for query in ("symbol_risk", "trial_count")
    )
    sampled_pdf = trial_counts_pdf[trial_counts_pdf.n_trials > 0]
    assert (trial_counts_pdf.groupby("portfolio_id").n_trials.sum() == 5).all()
    assert risk_pdf.groupby("portfolio_id").size().max() <= 5 and len(risk_pdf) < len(
        trial_counts_pdf
    )
    assert set(zip(risk_pdf.portfolio_id, risk_pdf.symbol)) == set(
        zip(sampled_pdf.portfolio_id, sampled_pdf.symbol)
    )


@pytest.mark.parametrize("name", ["portfolio_risk", "portfolio_percentiles"])
def test_portfolio_percentiles_with_and_without_trial_table(name, result, data_dir):
    changes = load_held_changes(data_dir)
    assert sorted(result["portfolio_id"].to_pylist()) == sorted(changes)
    for row in result.to_pylist():
        daily_changes = changes[row["portfolio_id"]]
        assert row.get("n_dates", len(daily_changes)) == len(daily_changes)
        assert all(
            is_near_percentile(row[column], daily_changes, p, 0.003)
            for column, p in SCENARIO_BP_QUANTILES.items()
        )


@pytest.mark.query("resample_rows")
def test_resample_rows(result, data_dir):
    expected_sql = "SELECT portfolio_id, symbol, trade_date FROM listed JOIN returns USING (symbol)"
    assert_same_rows(result.select(range(3)), select(data_dir, expected_sql))
    assert_uniform_draws(result)


@pytest.mark.query("resample_dates")
def test_resample_dates(result, data_dir):
    expected = select(
        data_dir, "SELECT portfolio_id, trade_date, change_bp FROM held_days"
    )
    assert_same_rows(result.select(range(3)), expected)
    assert_uniform_draws(result)


@pytest.mark.query("trial_count")
def test_trials_per_symbol_are_proportional_to_history_length(result, data_dir):
    trial_counts_pdf = result.to_pandas()
    history_lengths = trial_counts_pdf.symbol.map(
        load_returns_by_symbol(data_dir).count()
    )
    expected = (
        N_TRIALS
        * history_lengths
        / history_lengths.groupby(trial_counts_pdf.portfolio_id).transform("sum")
    )
    assert (trial_counts_pdf.groupby("portfolio_id").n_trials.sum() == N_TRIALS).all()
    assert (abs(trial_counts_pdf.n_trials - expected) < 5 * np.sqrt(expected)).all()


@pytest.mark.query("trial_convergence")
def test_trial_convergence(result, data_dir):
    changes = load_held_changes(data_dir)
    assert result.num_rows == 4 * len(changes)
    for portfolio_id, trials, exact_bp, sampled_bp, error_bp in to_sorted_rows(result):
        assert exact_bp == nearest_rank(changes[portfolio_id], 0.05)
        assert is_near_percentile(
            sampled_bp, changes[portfolio_id], 0.05, 2 / math.sqrt(trials)
        )
        assert error_bp == sampled_bp - exact_bp
    mean_abs_errors = result.to_pandas().abs().groupby("trials").error_bp.mean()
    assert mean_abs_errors[1_000] > mean_abs_errors[10_000] > mean_abs_errors[1_000_000]


@pytest.mark.query("var_confidence_interval")
def test_var_confidence_interval(result, data_dir):
    changes = load_held_changes(data_dir)
    assert result.num_rows == len(changes)
    for portfolio_id, p05_bp, lower, upper in to_sorted_rows(result):
        daily_changes = changes[portfolio_id]
        n_dates, ecdf = len(daily_changes), np.arange(1, len(daily_changes) + 1) / len(
            daily_changes
        )
        binomial_tail_terms = (
            float(math.comb(n_dates, k)) * ecdf**k * (1 - ecdf) ** (n_dates - k)
            for k in range(math.ceil(n_dates / 20))
        )
        bounds = daily_changes[
            np.searchsorted(1 - sum(binomial_tail_terms), [0.005, 0.07, 0.93, 0.995])
        ]
        assert p05_bp == nearest_rank(daily_changes, 0.05)
        assert bounds[0] <= lower <= bounds[1] and bounds[2] <= upper <= bounds[3]


@pytest.mark.query("ten_day_bootstrap")
def test_ten_day_bootstrap_matches_exact_convolution(result, data_dir):
    changes = load_held_changes(data_dir)
    assert result.num_rows == len(changes)
    for portfolio_id, n_dates, *percentiles in to_sorted_rows(result):
        daily_changes = changes[portfolio_id]
        # Use wider bins for the convolution when daily changes span millions of basis points.
        bin_width = np.ptp(daily_changes) // 300_000 + 1
        one_day_pmf = np.bincount(
            (daily_changes - daily_changes[0]) // bin_width
        ) / len(daily_changes)
        fft_size = 2 ** (10 * len(one_day_pmf)).bit_length()
        ten_day_cdf = (
            np.fft.irfft(np.fft.rfft(one_day_pmf, fft_size) ** 10).clip(0).cumsum()
        )
        levels = [[0.04, 0.48, 0.94], [0.06, 0.52, 0.96]]
        lower, upper = 10 * daily_changes[0] + bin_width * np.searchsorted(
            ten_day_cdf, levels
        )
        assert n_dates == len(daily_changes)
        assert (lower + 10 * (bin_width - 1) <= percentiles).all() and (
            percentiles <= upper
        ).all()


@pytest.fixture(scope="module")
def reordered_subset(tmp_path_factory):
    tables = {name: rows[::-1] for name, rows in edge_case_tables().items()}
    tables["portfolios"] = [row for row in tables["portfolios"] if row[0] % 2]
    return write_tables(tmp_path_factory.mktemp("subset"), **tables)


@pytest.mark.parametrize(
    ("query", "options"),
    [
        ("rebalanced_outcomes", {"trials": 300}),
        ("symbol_risk", {"trials": 300}),
        ("portfolio_risk", {"trials": 300}),
        ("trial_count", {"trials": 300}),
        ("resample_rows", {"trials": 300}),
        ("resample_dates", {"trials": 300}),
        ("trial_convergence", {}),
        ("var_confidence_interval", {}),
        ("ten_day_bootstrap", {}),
        ("copula_portfolio_risk", {}),
    ],
)
def test_draws_depend_on_seed_but_not_on_row_order_or_other_portfolios(
    spark, odd_dir, reordered_subset, query, options
):
    def run_query(data_dir, seed):
        return to_sorted_rows(
            get_named_queries()[query](spark, data_dir, seed=seed, **options)
        )

    with ThreadPoolExecutor() as pool:
        full_rows, subset_rows, reseeded_rows = pool.map(
            run_query, [odd_dir, reordered_subset, odd_dir], [1, 1, 2]
        )
    assert subset_rows == [row for row in full_rows if row[0] % 2]
    assert reseeded_rows != full_rows
