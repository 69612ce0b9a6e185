WITH look_backs AS (
    SELECT symbol, months.month_start, 2 * sum(n_up) <= sum(n_dates) AS is_loser
    FROM (SELECT DISTINCT month_start FROM symbol_months) AS months
    JOIN symbol_months AS past
      ON date_diff('month', past.month_start, months.month_start) BETWEEN 1 AND 3
    GROUP BY symbol, months.month_start
), decided AS (
    SELECT *, count(*) FILTER (is_loser) OVER own AS n_losers
    FROM listed JOIN look_backs USING (symbol)
    WHERE total_amount > 0
    WINDOW own AS (PARTITION BY portfolio_id, month_start)
    QUALIFY count(*) OVER own = n_symbols
), scenarios AS (
    SELECT portfolio_id, month_start, n_losers,
           sum(pct_change * CASE
               WHEN is_loser THEN 1 / (2 * n_symbols)
               ELSE (1 - n_losers / (2 * n_symbols)) / (n_symbols - n_losers)
           END) AS rebalanced_pct,
           sum(pct_change / n_symbols) AS equal_pct
    FROM decided JOIN quotes USING (symbol)
    WHERE date_trunc('month', trade_date) = month_start
    GROUP BY portfolio_id, month_start, n_losers, n_symbols, trade_date
    HAVING count(*) >= n_symbols
)
SELECT portfolio_id, month_start, n_losers, count(*) AS n_dates,
       sum(ceil(100 * rebalanced_pct - 1e-6))::BIGINT AS rebalanced_bp,
       sum(ceil(100 * equal_pct - 1e-6))::BIGINT AS equal_bp
FROM scenarios
GROUP BY ALL
