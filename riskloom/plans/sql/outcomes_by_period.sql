WITH in_period AS (
    SELECT period_id, returns.*
    FROM history_periods JOIN returns
      ON coalesce(trade_date >= start_date, true) AND coalesce(trade_date <= end_date, true)
), decided AS (
    SELECT *, count(*) FILTER (is_loser) OVER own AS n_losers
    FROM (
        SELECT period_id, portfolio_id, total_amount, n_symbols, symbol,
               quantile_disc(ceil(100 * return_pct / n_symbols - 1e-6), 0.5) <= 0 AS is_loser
        FROM listed JOIN in_period USING (symbol) WHERE total_amount > 0 GROUP BY ALL
    )
    WINDOW own AS (PARTITION BY period_id, portfolio_id)
    QUALIFY count(*) OVER own = n_symbols
), scenarios AS (
    SELECT period_id, portfolio_id, n_losers,
           total_amount + floor(total_amount * ceil(100 * sum(return_pct * CASE
               WHEN is_loser THEN 1 / (2 * n_symbols)
               ELSE (1 - n_losers / (2 * n_symbols)) / (n_symbols - n_losers)
           END) - 1e-6) / 10000 + 0.5)::BIGINT AS dollars
    FROM decided JOIN in_period USING (period_id, symbol)
    GROUP BY period_id, portfolio_id, n_losers, total_amount, n_symbols, trade_date
    HAVING sum(n_rows) >= n_symbols
)
SELECT period_id, portfolio_id, n_losers, count(*) AS n_dates,
       quantile_disc(dollars, 0.05) AS worst_value, quantile_disc(dollars, 0.5) AS likely_value,
       quantile_disc(dollars, 0.95) AS best_value
FROM scenarios
GROUP BY ALL
