SELECT symbol, trade_date, close_price, update_id,
       (close_price / lag(close_price) OVER by_date - 1) * 100 AS pct_change
FROM newest_updates
WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date)
