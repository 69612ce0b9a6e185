SELECT trade_date, symbol, pct_change FROM parsed_quote_lines WHERE status = 'accepted'
ORDER BY trade_date, symbol, pct_change LIMIT 5
