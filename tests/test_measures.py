"""Check risk measures with non-default parameters against brute-force calculations."""

import numpy as np
import pytest

from riskloom.operators import measures
from tests.compare import assert_same_rows, nearest_rank
from tests.market import TRADING_DAYS, frame

CHANGES_BP = np.random.default_rng(9).integers(-40, 40, 60)
DAILY_CHANGES_SCHEMA = (
    "portfolio_id long, total_amount long, trade_date date, change_bp long"
)


@pytest.fixture(scope="module")
def days(spark):
    rows = [
        (1, 1000, day, int(change))
        for day, change in zip(TRADING_DAYS, CHANGES_BP, strict=False)
    ]
    return frame(spark, DAILY_CHANGES_SCHEMA, rows[::-1])


@pytest.mark.parametrize("window", [1, 7, 41, 59, 60])
def test_rolling_var_with_custom_window(days, window):
    expected = [
        (
            TRADING_DAYS[day],
            int(nearest_rank(CHANGES_BP[day - window : day], 0.05)),
            int(CHANGES_BP[day]),
        )
        for day in range(window, len(CHANGES_BP))
    ]
    rolling_var_df = measures.rolling_var(days, window)
    assert_same_rows(
        rolling_var_df.select("trade_date", "worst_bp", "change_bp"), expected
    )


@pytest.mark.parametrize("horizon", [1, 3, 60])
def test_multi_day_risk_with_custom_horizon(days, horizon):
    windows = np.lib.stride_tricks.sliding_window_view(1 + CHANGES_BP / 10000, horizon)
    values = 1000 * windows.prod(axis=1)
    expected = (
        1,
        len(values),
        *(float(nearest_rank(values, p)) for p in (0.05, 0.5, 0.95)),
    )
    assert_same_rows(measures.multi_day_risk(days, horizon), [expected])


def test_value_at_risk_with_fractional_confidence_levels(spark):
    losses_df = spark.range(1, 3001).selectExpr(
        "1 portfolio_id", "1000 total_amount", "-id change_bp"
    )
    var_df = measures.value_at_risk(losses_df, [97.5, 99.8, 99.9])
    expected = [(97.5, 2926, 2963.0), (99.8, 2995, 2997.5), (99.9, 2998, 2999.0)]
    assert_same_rows(var_df.select("confidence", "var_bp", "shortfall_bp"), expected)
