SELECT symbol, trade_date, (adj_close / lag(adj_close) OVER by_date - 1) * 100 AS pct_change
FROM standing_prices
WHERE isfinite(adj_close)
WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY lag(adj_close) OVER by_date <> 0
