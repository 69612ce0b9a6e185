"""Check market-wide estimates and fitted models against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from riskloom.models import correlation, peers, risk_groups
from riskloom.operators.components import find_connected_components
from riskloom.operators.returns import build_market_history, symbol_returns
from riskloom.plans import inputs, models, load_sql
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    nearest_rank,
    load_returns_by_symbol,
    to_sorted_rows,
    select,
    load_ticker_lists,
)
from tests.market import frame, quotes_from_returns


def select_non_constant_returns(returns):
    return returns.loc[:, (returns.count() >= 60) & (returns.nunique() > 1)]


def load_standardised_returns(data_dir):
    returns = select_non_constant_returns(
        load_returns_by_symbol(data_dir).clip(-20, 20)
    ).dropna(how="all")
    return ((returns - returns.mean()) / returns.std()).fillna(0)


def assert_finds_peers(actual, returns):
    correlations = (
        select_non_constant_returns(returns)
        .fillna(0)
        .corr()
        .rename_axis(index=None, columns=None)
        .stack()
    )
    expected = {
        (a, b): value
        for (a, b), value in correlations.items()
        if a < b and value >= 0.8
    }
    actual = to_sorted_rows(actual)
    assert expected and len({row[:2] for row in actual}) == len(actual) >= 0.98 * len(
        expected
    )
    assert all(value == pytest.approx(expected[a, b]) for a, b, value in actual)


@pytest.mark.query("approx_return_percentiles")
def test_approx_return_percentiles(result, data_dir):
    period_expr = "unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all']) AS span"
    query = f"SELECT span, list(pct_change) FROM (SELECT *, {period_expr} FROM quotes) GROUP BY span"
    returns_by_period = {
        period: np.sort(values)
        for period, values in to_sorted_rows(select(data_dir, query))
    }
    assert_same_rows(
        result.select(range(2)),
        [(period, len(values)) for period, values in returns_by_period.items()],
    )
    for period, count, *estimates in to_sorted_rows(result):
        for p, estimate in zip([0.01, 0.05, 0.5, 0.95, 0.99], estimates, strict=True):
            ranks = np.flatnonzero(returns_by_period[period] == estimate) + 1
            assert np.abs(ranks - p * count).min() <= 0.001 * count + 1


@pytest.mark.query("approx_portfolios_hit")
def test_approx_affected_portfolios(result, data_dir):
    drop_mask = load_returns_by_symbol(data_dir) <= -5
    ticker_lists = load_ticker_lists(data_dir).values()
    assert result.num_rows == drop_mask.any(axis=1).sum()
    for day, n_symbols, estimate in to_sorted_rows(result):
        falling_symbols = set(drop_mask.columns[drop_mask.loc[day]])
        exact_count = sum(
            not falling_symbols.isdisjoint(symbols) for symbols in ticker_lists
        )
        assert n_symbols == len(falling_symbols)
        assert abs(estimate - exact_count) <= 0.03 * exact_count


@pytest.mark.query("correlated_peers")
def test_find_correlated_peers(result, data_dir):
    assert_finds_peers(result, load_returns_by_symbol(data_dir))


def test_finds_peers_when_a_third_of_the_symbols_share_a_bucket(spark):
    rng = np.random.default_rng(1)
    returns = pd.DataFrame(rng.normal(size=(80, 90))).add_prefix("S")
    returns.iloc[:, :30] += rng.normal(0, 2.3, (80, 1))
    history = build_market_history(
        symbol_returns(frame(spark, "daily_quotes", quotes_from_returns(returns)))
    )
    assert_finds_peers(peers.correlated_peers(history, tile_side=8), returns)


def test_pair_correlations_are_unchanged_by_tiling(spark, odd_dir):
    args = inputs.load_portfolios_and_history(spark, odd_dir)
    pairs_df = correlation.held_pair_correlations(*args, tile_side=2)
    assert_matches_sql(pairs_df, odd_dir, load_sql("held_pair_correlations"))


def test_pair_correlations_for_constant_or_near_constant_returns_on_common_dates(spark):
    noise = np.random.default_rng(8).normal(size=30)
    returns = {"A": [0.1] * 30 + [900.0], "B": noise, "C": 1e4 + noise / 1024}
    history = build_market_history(
        symbol_returns(frame(spark, "daily_quotes", quotes_from_returns(returns)))
    )
    portfolios_df = frame(spark, "portfolios", [(1, None, None, "C,B,A")])
    assert_same_rows(
        correlation.held_pair_correlations(portfolios_df, history),
        [
            ("A", "B", 1, 30, 0.0, None),
            ("A", "C", 1, 30, 0.0, None),
            ("B", "C", 1, 30, float(noise.var(ddof=1) / 1024), 1.0),
        ],
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = np.random.default_rng(2).permutation(60).tolist()
    edges = [
        tuple(sorted(pair)) for pair in zip(path_nodes, path_nodes[1:], strict=False)
    ]
    edges += [(leaf, 999) for leaf in range(100, 140)]
    expected = [(0, node) for node in range(1, 60)]
    expected += [(100, node) for node in [*range(101, 140), 999]]
    assert_same_rows(
        find_connected_components(frame(spark, "low long, high long", edges)), expected
    )


@pytest.mark.query("return_factors")
def test_fit_return_factors(result, data_dir):
    matrix = load_standardised_returns(data_dir)
    pdf = result.to_pandas()
    scores = pdf.pivot(index="trade_date", columns="factor_no", values="score")
    eigenvalues = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert list(scores.index) == list(matrix.index) and list(scores.columns) == [
        1,
        2,
        3,
    ]
    assert np.allclose(scores.T @ scores, np.eye(3))
    assert np.allclose(((matrix.T @ scores) ** 2).sum(), eigenvalues[:3])
    assert np.allclose(
        pdf.groupby("factor_no").explained_share.max(),
        eigenvalues[:3] / eigenvalues.sum(),
    )


def test_factor_loadings_are_written(spark, odd_dir, tmp_path):
    pdf = models.return_factors(spark, odd_dir, str(tmp_path)).toArrow().to_pandas()
    scores = pdf.pivot(index="trade_date", columns="factor_no", values="score")
    expected = (load_standardised_returns(odd_dir).T @ scores).stack().reset_index()
    loadings_df = spark.read.parquet(str(tmp_path / "v00000000" / "loadings"))
    assert_same_rows(loadings_df, expected.itertuples(index=False))


def garch_losses(returns, alpha, beta):
    long_run_variance = variance = np.mean(returns**2)
    total_loss = 0
    for value in returns:
        total_loss = total_loss + np.log(variance) + value**2 / variance
        variance = (
            (1 - alpha - beta) * long_run_variance + alpha * value**2 + beta * variance
        )
    return total_loss / len(returns), np.sqrt(variance)


@pytest.mark.query("garch_volatility")
def test_garch_volatility(result, data_dir):
    returns = load_returns_by_symbol(data_dir).clip(-20, 20)
    counts = returns.count()[(returns.count() >= 250) & (returns.abs().max() > 0)]
    param_grid = (
        np.array(
            [(alpha, beta) for alpha in range(100) for beta in range(100 - alpha)]
        ).T
        / 100
    )
    assert_same_rows(result.select(range(2)), counts.items())
    for symbol, _, alpha, beta, loss, next_volatility in to_sorted_rows(result):
        series = returns[symbol].dropna().to_numpy()
        assert alpha >= 0 and beta >= 0 and alpha + beta <= 0.999
        assert (loss, next_volatility) == pytest.approx(
            garch_losses(series, alpha, beta)
        )
        assert loss <= garch_losses(series, *param_grid)[0].min() + 1e-5


@pytest.mark.query("symbol_risk_groups")
def test_symbol_risk_groups(result, data_dir):
    returns = load_returns_by_symbol(data_dir)
    expected = [
        (symbol, *(float(nearest_rank(series.dropna(), p)) for p in (0.05, 0.5, 0.95)))
        for symbol, series in returns.items()
        if series.count() >= 60
    ]
    assert_same_rows(result.select(range(4)), expected)

    pdf = result.to_pandas().sort_values(["p05", "symbol"])
    points = pdf[["p05", "p50", "p95"]].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    groups = [points[pdf.group_no == group_no] for group_no in (1, 2, 3, 4)]
    distances = [((points - group.mean(axis=0)) ** 2).sum(axis=1) for group in groups]

    def compute_inertia(clusters):
        return sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)

    assert all(len(group) for group in groups)
    assert (np.argmin(distances, axis=0) + 1 == pdf.group_no).mean() >= 0.99
    assert compute_inertia(groups) <= compute_inertia(np.array_split(points, 4))


@pytest.mark.parametrize(("n_kinds", "n_groups"), [(1, 1), (3, 3), (5, 4)])
def test_risk_groups_when_all_symbols_have_the_same_p05(spark, n_kinds, n_groups):
    returns = {f"S{i}": [-0.1] * 20 + [0.1 * (i % n_kinds)] * 40 for i in range(15)}
    quotes_df = frame(spark, "daily_quotes", quotes_from_returns(returns))
    groups = (
        risk_groups.symbol_risk_groups(symbol_returns(quotes_df)).toArrow().to_pandas()
    )
    assert sorted(groups.group_no.unique()) == list(range(1, n_groups + 1))
    assert (groups.groupby("p50").group_no.nunique() == 1).all()
