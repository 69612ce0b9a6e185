"""Test queries against their reference SQL on random tables with ties and edge-case symbols.

Numbers come from a small set of binary fractions, so sums are exact and every tie-breaking rule
is exercised.
"""

import random
from datetime import UTC, date, datetime, timedelta

import pytest

from riskloom.plans import has_sql, load_sql
from riskloom.plans.catalog import get_named_queries
from tests.compare import assert_matches_sql
from tests.market import TRADING_DAYS, INF, NAN, edge_case_tables, write_tables

# Synthetic symbols. The last two sort differently by code point than by UTF-16 code unit.
SYMBOLS = ["A", "a", "", " B", "null", "01", "x/y:*", 'q"\n,', "\uff21", "\U0001f600"]
DATES = [date(1969, 12, 31), *TRADING_DAYS, date(2200, 1, 1)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = random.Random(0)
    portfolio_ids = [-(2**63), 2**63 - 1, *range(-3, 25)]
    early_dates = DATES[:8]

    def sample_value(*values, edge_cases=(None, NAN, INF, -INF, 0.0, -0.0)):
        return rng.choice(edge_cases if rng.random() < 0.03 else values)

    def make_bar():
        prices = [sample_value(8.0, 16.0, 32.0, -4.0) for _ in range(5)]
        return *prices[:4], rng.choice([None, 0, -1, 128, 2**40]), prices[4]

    def make_update(update_id):
        quoted_at = datetime(1969, 12, 31, 22, tzinfo=UTC) + timedelta(
            hours=rng.randrange(8) / 2
        )
        received_at = quoted_at + timedelta(seconds=rng.choice([-5, 0, 60, 61]))
        return (
            update_id,
            rng.choice(SYMBOLS),
            rng.choice(early_dates),
            quoted_at,
            received_at,
            *make_bar(),
        )

    def make_portfolio(portfolio_id):
        tickers = ",".join(rng.choices(SYMBOLS, k=rng.randrange(1, 4)))
        return (
            portfolio_id,
            sample_value(1024, 4096, edge_cases=(None, 0)),
            rng.randrange(4),
            tickers,
        )

    def make_lot(lot_id):
        amount = sample_value(256.0, 256.0, -256.0, 512.0)
        return (
            lot_id,
            rng.choice(portfolio_ids),
            rng.choice(SYMBOLS),
            amount,
            rng.choice(early_dates),
        )

    updates = [make_update(update_id) for update_id in range(-20, 130)]
    tables = edge_case_tables() | {
        "daily_quotes": [
            (
                day,
                *make_bar(),
                symbol,
                sample_value(-6.0, -1.0, -0.5, 0.0, 0.0, 0.5, 1.0, 2.0),
            )
            for symbol in SYMBOLS
            for day in DATES
            for _ in range(sample_value(1, edge_cases=(0, 2, 3)))
        ],
        "daily_prices": [
            (price_id, rng.choice(SYMBOLS), rng.choice(early_dates), *make_bar())
            for price_id in range(120)
        ],
        "price_updates": updates + updates[::4],
        "portfolios": [make_portfolio(portfolio_id) for portfolio_id in portfolio_ids],
        "holdings": [make_lot(lot_id) for lot_id in range(120)],
        "trading_days": [(day,) for day in DATES if rng.random() < 0.95],
    }
    return write_tables(tmp_path_factory.mktemp("ties"), **tables)


@pytest.mark.parametrize(
    "name", [name for name in get_named_queries() if has_sql(name)]
)
def test_query_matches_reference_sql(name, result, data_dir):
    assert_matches_sql(result, data_dir, load_sql(name))
