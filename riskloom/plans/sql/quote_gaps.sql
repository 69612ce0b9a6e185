WITH covered AS (
    SELECT symbol, trade_date AS before,
           lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS after
    FROM returns SEMI JOIN trading_days USING (trade_date)
)
SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS n_days
FROM covered JOIN trading_days ON trade_date > before AND trade_date < after
GROUP BY symbol, before
