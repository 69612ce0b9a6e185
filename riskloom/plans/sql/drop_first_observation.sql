SELECT symbol, trade_date, close_price, lag(close_price) OVER by_date AS previous_close
FROM standing_prices
WHERE isfinite(close_price)
WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY row_number() OVER by_date > 1
