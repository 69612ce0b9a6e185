SELECT portfolio_id, symbol, trade_date, n_rows, weight, return_pct
FROM weights JOIN returns USING (symbol)
