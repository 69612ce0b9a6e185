SELECT trade_date, symbol, pct_change FROM quotes ORDER BY trade_date, symbol, pct_change LIMIT 10
