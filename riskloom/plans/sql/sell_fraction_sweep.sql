SELECT portfolio_id, sell_percent, quantile_disc(bp, 0.05) AS p05_bp,
       quantile_disc(bp, 0.5) AS p50_bp, quantile_disc(bp, 0.95) AS p95_bp
FROM (
    SELECT portfolio_id, sell_percent,
           ceil(100 * sum(pct_change / n_symbols * CASE
               WHEN is_loser THEN 1 - sell_percent / 100
               ELSE 1 + sell_percent / 100 * n_losers / (n_symbols - n_losers)
           END) - 1e-6)::BIGINT AS bp
    FROM (SELECT *, unnest([0, 25, 50, 75, 100]) AS sell_percent FROM rebalanced)
    JOIN quotes USING (symbol)
    GROUP BY portfolio_id, sell_percent, n_symbols, trade_date
    HAVING count(*) >= n_symbols
)
GROUP BY ALL
