"""Test that results are unchanged when a series table broadcasts only its most widely held series."""

import pytest

from riskloom.operators.book import WIDE_PORTFOLIO_SETTING
from riskloom.operators.series import SeriesTable
from riskloom.plans import models, load_sql
from tests.compare import assert_matches_sql


@pytest.fixture
def data_dir(odd_dir, configure, monkeypatch):
    configure({WIDE_PORTFOLIO_SETTING: "2"})
    monkeypatch.setattr(
        SeriesTable, "_broadcast_limit", lambda table: table.n_bytes // 2
    )
    return odd_dir


@pytest.mark.parametrize(
    "name",
    [
        "compounded_rebalancing",
        "month_end_risk_changes",
        "outcomes_by_period",
        "portfolio_performance",
        "stream_portfolio_pnl",
        "walk_forward_rebalance",
    ],
)
def test_query_matches_reference_sql(name, result, data_dir):
    assert_matches_sql(result, data_dir, load_sql(name))


@pytest.mark.query("copula_portfolio_risk")
def test_copula_risk_is_unchanged_by_partial_broadcast(
    spark, result, data_dir, monkeypatch
):
    monkeypatch.undo()
    expected = (
        models.copula_portfolio_risk(spark, data_dir).toArrow().sort_by("portfolio_id")
    )
    assert result.sort_by("portfolio_id").to_pylist() == expected.to_pylist()
