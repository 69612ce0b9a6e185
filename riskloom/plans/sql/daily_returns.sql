SELECT *, (close_price / previous_close - 1) * 100 AS pct_change
FROM (
    SELECT symbol, trade_date, close_price,
           lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close
    FROM standing_prices WHERE isfinite(close_price)
)
WHERE previous_close <> 0
