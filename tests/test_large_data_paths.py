"""Check that the large-data query plans return the same results as the small-data plans.

Broadcasting is disabled, and any portfolio with more than two symbols is treated as wide.
"""

import pytest

from riskloom.operators.book import WIDE_PORTFOLIO_SETTING
from riskloom.operators.series import BROADCAST_BYTES_SETTING
from riskloom.plans import load_sql
from tests.compare import assert_matches_sql

LARGE_DATA_CONF = {
    BROADCAST_BYTES_SETTING: "-1",
    WIDE_PORTFOLIO_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def data_dir(odd_dir, configure):
    configure(LARGE_DATA_CONF)
    return odd_dir


@pytest.mark.parametrize(
    "name",
    [
        "compounded_rebalancing",
        "correlation_clusters",
        "diversification_benefit",
        "filter_symbol",
        "held_pair_correlations",
        "incremental_var",
        "mark_to_market",
        "month_end_risk_changes",
        "outcomes_by_period",
        "portfolio_daily_returns",
        "portfolio_performance",
        "rebalanced_outcomes_exact",
        "scenario_counts",
        "sell_fraction_sweep",
        "stream_portfolio_pnl",
        "stress_replay",
        "symbol_contributions",
        "tail_contributions",
        "validate_portfolios",
        "walk_forward_rebalance",
        "worst_days",
    ],
)
def test_large_data_plan_matches_reference_sql(name, result, data_dir):
    assert_matches_sql(result, data_dir, load_sql(name))
