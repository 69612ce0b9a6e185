"""Tests for forecasts and imputation: holdout accuracy and absence of data leakage."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from unittest import mock

import numpy as np
import pytest

from riskloom.models import forecasts, imputation
from riskloom.plans import inputs, models
from tests.compare import assert_same_rows, to_sorted_rows, select
from tests.market import edge_case_tables, write_tables


def pinball_loss(actual, forecast):
    return np.maximum(0.05 * (actual - forecast), 0.95 * (forecast - actual)).mean()


def area_under_curve(labels, scores):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def run_before_and_after_change(
    spark, query, original_dir, perturbed_dir, should_perturb
):
    """Run a query on the edge-case dataset and on a copy with the selected returns perturbed."""
    tables = edge_case_tables()
    tables["daily_quotes"] = [
        (
            day,
            *bar,
            symbol,
            3 - 2 * value if value and should_perturb(symbol, day) else value,
        )
        for day, *bar, symbol, value in tables["daily_quotes"]
    ]
    data_dirs = [original_dir, write_tables(perturbed_dir, **tables)]
    with ThreadPoolExecutor() as pool:
        return list(pool.map(lambda data_dir: query(spark, data_dir), data_dirs))


@pytest.mark.query("next_day_var_model")
def test_var_forecast_beats_fixed_percentile_baseline(result, data_dir):
    expected_sql = """
        SELECT symbol, trade_date, return_pct, baseline_pct FROM returns JOIN (
            SELECT symbol, quantile_disc(return_pct, 0.05) AS baseline_pct FROM returns
            WHERE trade_date < '2023-09-01' GROUP BY symbol HAVING count(*) >= 60
        ) USING (symbol) WHERE trade_date >= '2023-09-01'"""
    assert_same_rows(result.select(range(4)), select(data_dir, expected_sql))
    pdf = result.to_pandas()
    assert np.isfinite(pdf.forecast_pct).all()
    assert 0.03 <= (pdf.return_pct < pdf.forecast_pct).mean() <= 0.08
    baseline_loss = pinball_loss(pdf.return_pct, pdf.baseline_pct)
    assert pinball_loss(pdf.return_pct, pdf.forecast_pct) < baseline_loss


def test_var_forecast_has_no_lookahead_bias(spark, odd_dir, tmp_path):
    cutoff_date = date(2023, 10, 2)
    results = run_before_and_after_change(
        spark,
        models.next_day_var_model,
        odd_dir,
        tmp_path,
        lambda _, trade_date: trade_date >= cutoff_date,
    )
    columns = "trade_date", "symbol", "forecast_pct"
    before, after = (to_sorted_rows(df.select(*columns)) for df in results)
    assert_same_rows(
        *([row for row in rows if row[0] <= cutoff_date] for rows in (before, after))
    )
    assert before != after


@pytest.mark.query("next_month_gainer_model")
def test_gainer_forecast_beats_previous_month_baseline(result, data_dir):
    expected_sql = """
        SELECT now.symbol, now.month_start, 2 * now.n_up > now.n_dates, past.n_up / past.n_dates
        FROM symbol_months now JOIN symbol_months past
          ON past.symbol = now.symbol AND past.month_start + INTERVAL 1 MONTH = now.month_start
        WHERE now.month_start >= '2023-09-01'"""
    assert_same_rows(result.select(range(4)), select(data_dir, expected_sql))
    pdf = result.to_pandas()
    assert pdf.probability.between(0, 1).all()
    baseline_auc = area_under_curve(pdf.is_gainer, pdf.previous_share)
    assert area_under_curve(pdf.is_gainer, pdf.probability) > baseline_auc


def test_gainer_forecast_has_no_lookahead_bias(spark, odd_dir, tmp_path):
    cutoff_month = date(2023, 10, 1)
    results = run_before_and_after_change(
        spark,
        models.next_month_gainer_model,
        odd_dir,
        tmp_path,
        lambda _, trade_date: trade_date >= cutoff_month,
    )
    columns = "month_start", "symbol", "probability"
    before, after = (to_sorted_rows(df.select(*columns)) for df in results)
    assert_same_rows(
        *([row for row in rows if row[0] <= cutoff_month] for rows in (before, after))
    )
    assert before != after


def test_gainer_forecast_falls_back_to_previous_month_without_training_data(
    spark, odd_dir, tmp_path
):
    returns_df = inputs.returns(spark, odd_dir)
    model_path = tmp_path / "model"
    rows = forecasts.next_month_gainer_model(
        returns_df, date(2000, 1, 1), str(model_path)
    ).collect()
    assert rows and all(row["probability"] == row["previous_share"] for row in rows)
    assert (model_path / "metadata").exists()


@pytest.mark.query("impute_missing_returns")
def test_imputation_beats_daily_mean_baseline(result, data_dir):
    expected_sql = """
        WITH marked AS (
            SELECT symbol, trade_date, least(20, greatest(-20, return_pct)) AS actual_pct,
                   (day(trade_date) + greatest(unicode(symbol), 0)) % 20 = 0 AS hidden
            FROM returns SEMI JOIN trading_days USING (trade_date)
        )
        SELECT symbol, trade_date, actual_pct, coalesce(baseline_pct, 0)
        FROM (SELECT symbol, min(trade_date) AS a, max(trade_date) AS b FROM marked GROUP BY symbol)
        JOIN trading_days ON trade_date BETWEEN a AND b
        LEFT JOIN marked USING (symbol, trade_date)
        LEFT JOIN (
            SELECT trade_date, avg(actual_pct) AS baseline_pct FROM marked
            WHERE NOT hidden GROUP BY trade_date
        ) USING (trade_date)
        WHERE hidden IS NOT FALSE"""
    assert_same_rows(result.select(range(4)), select(data_dir, expected_sql))
    pdf = result.to_pandas()
    squared_errors = (
        pdf[["estimate_pct", "baseline_pct"]].sub(pdf.actual_pct, axis=0) ** 2
    )
    assert np.isfinite(pdf.estimate_pct).all()
    assert squared_errors.estimate_pct.mean() < squared_errors.baseline_pct.mean()


def test_multi_pass_imputation_matches_single_pass(spark, odd_dir, monkeypatch):
    refit_spy = mock.Mock(wraps=imputation._refit)
    monkeypatch.setattr(imputation, "_refit", refit_spy)
    single_pass = models.impute_missing_returns(spark, odd_dir).toArrow()
    n_days, n_factors = refit_spy.call_args.args[2].shape
    monkeypatch.setattr(
        imputation, "_VALUES_PER_PASS", (n_days // 3 + 1) * n_factors**2
    )
    assert_same_rows(
        models.impute_missing_returns(spark, odd_dir).toArrow(), single_pass
    )
    assert refit_spy.call_count == 1 + 3


def test_imputation_does_not_leak_holdout_returns(spark, odd_dir, tmp_path):
    def is_holdout(symbol, trade_date):
        return (trade_date.day + ord(symbol[:1] or "\0")) % 20 == 0

    query = models.impute_missing_returns
    before_df, after_df = run_before_and_after_change(
        spark, query, odd_dir, tmp_path, is_holdout
    )
    assert_same_rows(before_df.drop("actual_pct"), after_df.drop("actual_pct"))
