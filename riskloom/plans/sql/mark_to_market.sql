WITH closes AS (SELECT * FROM standing_prices WHERE isfinite(close_price) AND close_price > 0)
SELECT lot_id, portfolio_id, symbol,
       max(trade_date) FILTER (trade_date <= bought_on) AS cost_date,
       arg_max(close_price, trade_date) FILTER (trade_date <= bought_on) AS cost_close,
       max(trade_date) AS last_date, arg_max(close_price, trade_date) AS last_close,
       CASE WHEN isfinite(amount) THEN amount * last_close / cost_close END AS market_value
FROM holdings LEFT JOIN closes USING (symbol)
GROUP BY lot_id, portfolio_id, symbol, amount
