SELECT *, (100 + adjusted_pct) / (100 + close_pct) AS ratio
FROM (
    SELECT symbol, trade_date, (close_price / lag(close_price) OVER by_date - 1) * 100 AS close_pct,
           (adj_close / lag(adj_close) OVER by_date - 1) * 100 AS adjusted_pct
    FROM standing_prices
    WHERE isfinite(close_price) AND close_price > 0 AND isfinite(adj_close) AND adj_close > 0
    WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date)
)
WHERE abs(close_pct - adjusted_pct) > 0.1
