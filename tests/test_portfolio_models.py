"""Test tail, regime and copula models against brute force and synthetic data with known parameters."""

import numpy as np
import pandas as pd
import pytest

from riskloom.models import copula, hedges, regimes, student_t
from riskloom.operators.book import WIDE_PORTFOLIO_SETTING
from riskloom.operators.returns import build_market_history, symbol_returns
from riskloom.operators.series import BROADCAST_BYTES_SETTING
from riskloom.plans import inputs, models
from tests.compare import (
    assert_same_rows,
    load_held_changes,
    nearest_rank,
    load_returns_by_symbol,
    to_sorted_rows,
    select,
)
from tests.market import TRADING_DAYS, frame, quotes_from_returns, write_tables


def make_market_history(spark, returns_matrix):
    quotes = quotes_from_returns(
        pd.DataFrame(returns_matrix).rename(columns="S{:03}".format)
    )
    return build_market_history(symbol_returns(frame(spark, "daily_quotes", quotes)))


def pareto_log_likelihood(excesses, shape, scale):
    log_args = 1 + np.multiply.outer(shape / scale, excesses)
    log_sum = np.log(np.maximum(log_args, 1e-300)).sum(axis=-1)
    return -len(excesses) * np.log(scale) - (1 + 1 / shape) * log_sum


@pytest.mark.query("tail_model_var")
def test_tail_fit_likelihood_is_no_worse_than_grid_search(result, data_dir):
    losses = {
        portfolio_id: -daily_changes
        for portfolio_id, daily_changes in load_held_changes(data_dir).items()
    }
    thresholds = {
        portfolio_id: int(nearest_rank(daily_losses, 0.9))
        for portfolio_id, daily_losses in losses.items()
    }
    exceedance_counts = [
        (key, threshold, int((losses[key] > threshold).sum()))
        for key, threshold in thresholds.items()
    ]
    assert_same_rows(
        result.select(range(3)), [row for row in exceedance_counts if row[2] >= 20]
    )

    for portfolio_id, threshold, n_excess, shape, scale, var_bp in to_sorted_rows(
        result
    ):
        excesses = losses[portfolio_id][:n_excess] - threshold
        grid = np.meshgrid(
            np.linspace(-0.5, 1, 60), np.median(excesses) * np.geomspace(0.3, 5, 90)
        )
        best_log_likelihood = pareto_log_likelihood(excesses, *grid).max()
        conditional_tail_prob = 0.001 * len(losses[portfolio_id]) / n_excess
        assert -0.5 <= shape <= 1 and scale > 0
        assert (
            pareto_log_likelihood(excesses, shape, scale) >= best_log_likelihood - 1e-4
        )
        assert var_bp == pytest.approx(
            threshold + scale * (conditional_tail_prob**-shape - 1) / shape
        )


def test_detects_known_market_regimes(spark):
    rng = np.random.default_rng(4)
    is_stressed = np.arange(len(TRADING_DAYS)) % 100 >= 75
    shocks = rng.normal(size=(len(TRADING_DAYS), 1)) + rng.normal(
        size=(len(TRADING_DAYS), 30)
    )
    returns = (
        shocks * np.where(is_stressed, 2.0, 1.0)[:, None] * rng.uniform(0.5, 3, 30)
    )
    returns[10, 0] = 900
    detected = (
        regimes.detect_market_regimes(make_market_history(spark, returns))
        .orderBy("trade_date")
        .toArrow()
    )
    assert ((np.array(detected["regime"]) == "stressed") == is_stressed).mean() > 0.97


@pytest.mark.query("regime_portfolio_risk")
def test_regime_risk_groups_daily_returns_by_portfolio_and_regime(
    spark, result, data_dir
):
    labels = models.market_regimes(spark, data_dir).toArrow().to_pandas()
    daily_changes = (
        select(data_dir, "SELECT * FROM held_days")
        .to_pandas()
        .merge(labels, on="trade_date")
    )
    expected = [
        (
            int(key[0]),
            key[1],
            len(group),
            *(int(nearest_rank(group, p)) for p in (0.05, 0.5, 0.95)),
        )
        for key, group in daily_changes.groupby(["portfolio_id", "regime"]).change_bp
    ]
    assert_same_rows(result.select(range(6)), expected)
    median_p05 = result.to_pandas().groupby("regime").p05_bp.median()
    assert median_p05["stressed"] < 1.3 * median_p05["calm"] < 0


def test_student_t_fit_recovers_known_parameters():
    rng = np.random.default_rng(5)
    samples = np.array(
        [0.5 + 2 * rng.standard_t(3, 20_000), rng.normal(-1, 0.1, 20_000)]
    )
    samples[0, ::7] = np.nan
    locations, scales, degrees_of_freedom = student_t.fit(samples)
    assert np.allclose(locations, [0.5, -1], atol=0.05)
    assert np.allclose(scales, [2, 0.1], rtol=0.05)
    assert list(degrees_of_freedom) == [3, 50]


def test_student_t_quantiles_match_published_tables():
    levels = np.array([[0.975, 0.005]] * 2)
    ones = np.ones(2)
    quantiles = student_t.quantiles(levels, 0 * ones, ones, np.array([3, 20]))
    assert np.allclose(quantiles, [[3.182, -5.841], [2.086, -2.845]], atol=0.001)


@pytest.mark.parametrize("freedom", [4, 1000])
def test_simulation_preserves_rank_correlation_and_tail_dependence(spark, freedom):
    rng = np.random.default_rng(6)

    def generate_returns(n_days):
        sector_factors = np.repeat(rng.normal(size=(n_days, 2)), 30, axis=1)
        scale = np.sqrt(freedom / rng.chisquare(freedom, (n_days, 1)))
        return (0.6 * sector_factors + 0.8 * rng.normal(size=(n_days, 60))) * scale

    def compute_dependence_stats(returns):
        ranks = pd.DataFrame(returns).rank(pct=True).to_numpy()
        correlation = np.corrcoef(ranks.T)
        is_extreme = np.abs(ranks - 0.5) > 0.475
        tail_dependence = (is_extreme[:, :30] & is_extreme[:, 30:]).mean() / 0.05
        return (
            correlation[:15, 15:30].mean(),
            correlation[:30, 30:].mean(),
            tail_dependence,
        )

    simulated_df = copula.simulate_market(
        make_market_history(spark, generate_returns(len(TRADING_DAYS)))
    ).rows.orderBy("symbol")
    simulated = np.array(simulated_df.toArrow()["returns"].to_pylist()).T
    reference = generate_returns(20_000)
    assert np.allclose(
        compute_dependence_stats(simulated),
        compute_dependence_stats(reference),
        atol=0.06,
    )
    p05_returns = [
        np.quantile(returns.mean(axis=1), 0.05) for returns in (simulated, reference)
    ]
    assert p05_returns[0] == pytest.approx(p05_returns[1], rel=0.15)


def test_copula_var_breach_rate_matches_confidence_for_single_sector_portfolios(spark):
    rng = np.random.default_rng(8)
    n_sectors = 48
    sector_size = 20
    sector_factors = np.repeat(
        rng.normal(size=(len(TRADING_DAYS), n_sectors)), sector_size, axis=1
    )
    returns = 0.8 * sector_factors + 0.6 * rng.normal(size=sector_factors.shape)
    portfolios_df = frame(
        spark, "portfolios", [(i, sector_size, None, None) for i in range(n_sectors)]
    )
    lots = [
        (lot_id, lot_id // sector_size, f"S{lot_id:03}", 1.0, None)
        for lot_id in range(n_sectors * sector_size)
    ]
    risk_df = copula.copula_portfolio_risk(
        portfolios_df,
        frame(spark, "holdings", lots),
        make_market_history(spark, returns),
        4000,
        [95],
    )
    risk_pdf = risk_df.toPandas().sort_values("portfolio_id")
    changes_bp = 100 * returns.reshape(len(TRADING_DAYS), n_sectors, sector_size).mean(
        axis=2
    )
    assert (risk_pdf.n_scenarios == 4000).all()
    assert 0.04 < (changes_bp < -risk_pdf.var_bp.to_numpy()).mean() < 0.06


def test_symbol_with_short_history_uses_pooled_distribution(spark):
    returns = 2 * np.random.default_rng(3).normal(size=(len(TRADING_DAYS), 12))
    returns[1:, 0] = np.nan
    pooled_rows = (
        copula.simulate_market(make_market_history(spark, returns))
        .rows.where("is_pooled")
        .collect()
    )
    assert [row.symbol for row in pooled_rows] == ["S000"]
    assert np.std(pooled_rows[0].returns) == pytest.approx(2, rel=0.1)


def test_return_distributions_recover_known_parameters(spark, tmp_path):
    true_params = {"FAT": (-0.5, 2.0, 3.0), "THIN": (1.5, 0.25, 12.0)}
    rng = np.random.default_rng(4)
    levels = (np.arange(300) + 0.5) / 300
    returns = {
        symbol: location
        + scale * np.quantile(rng.standard_t(degrees_of_freedom, 500_000), levels)
        for symbol, (location, scale, degrees_of_freedom) in true_params.items()
    }
    data_dir = write_tables(
        tmp_path, daily_quotes=quotes_from_returns(returns | {"SHORT": [1.0] * 19})
    )
    fitted = to_sorted_rows(models.return_distributions(spark, data_dir))
    assert [row[:2] for row in fitted] == [("FAT", 300), ("THIN", 300)]
    assert np.allclose(
        [row[2:] for row in fitted], list(true_params.values()), rtol=0.03
    )


def test_copula_risk_is_unchanged_on_wide_portfolio_path(spark, odd_dir, configure):
    expected = to_sorted_rows(models.copula_portfolio_risk(spark, odd_dir))
    configure({WIDE_PORTFOLIO_SETTING: "1", BROADCAST_BYTES_SETTING: "0"})
    assert_same_rows(models.copula_portfolio_risk(spark, odd_dir), expected)


@pytest.mark.query("copula_portfolio_risk")
def test_copula_var_breach_rate_approximates_confidence(result, data_dir):
    expected_sql = """
        SELECT portfolio_id, unnest([95, 99]), count(*) FILTER (n_returns < 20) FROM weights
        JOIN (SELECT symbol, count(*) AS n_returns FROM returns GROUP BY symbol) USING (symbol)
        GROUP BY portfolio_id, n_symbols HAVING count(*) = n_symbols"""
    assert_same_rows(result.select([0, 1, "n_pooled"]), select(data_dir, expected_sql))
    changes = load_held_changes(data_dir)
    risk_pdf = result.to_pandas()
    assert (risk_pdf.shortfall_bp >= risk_pdf.var_bp).all()
    for confidence, group in risk_pdf[risk_pdf.portfolio_id.isin(changes)].groupby(
        "confidence"
    ):
        breaches = [
            changes[row.portfolio_id] < -row.var_bp for row in group.itertuples()
        ]
        assert 0.6 < np.concatenate(breaches).mean() / (1 - confidence / 100) < 1.6


def test_best_hedge_matches_brute_force_search(spark, data_dir):
    book = inputs.load_held_book(spark, data_dir, whole_market=True)
    hedge_by_portfolio = {
        row.portfolio_id: row
        for row in hedges.best_hedges(book, tile_side=16).collect()
    }
    returns = load_returns_by_symbol(data_dir).fillna(0)
    positions = select(
        data_dir, "SELECT portfolio_id, list(symbol) FROM weights GROUP BY ALL"
    )
    held_symbols = dict(to_sorted_rows(positions))
    n_expected = 0
    for portfolio_id, group in (
        select(data_dir, "FROM held_days").to_pandas().groupby("portfolio_id")
    ):
        changes = group.set_index("trade_date").change_bp
        candidates = returns.loc[changes.index].drop(columns=held_symbols[portfolio_id])
        candidates = candidates.loc[:, candidates.min() < candidates.max()]
        if len(changes) < 60 or changes.nunique() == 1 or candidates.empty:
            continue
        row, n_expected = hedge_by_portfolio[portfolio_id], n_expected + 1
        correlations = candidates.corrwith(changes)
        hedge_returns = candidates[row.symbol]
        weight = -changes.cov(hedge_returns) / (100 * hedge_returns.var())
        hedged_volatility = (changes + 100 * weight * hedge_returns).std()
        assert row.n_dates == len(changes)
        assert abs(row.correlation) == pytest.approx(correlations.abs().max())
        assert row[3:] == pytest.approx(
            (correlations[row.symbol], weight, changes.std(), hedged_volatility)
        )
    assert len(hedge_by_portfolio) == n_expected > 0
