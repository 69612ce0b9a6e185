SELECT symbol, count(*) AS n_rows, min(trade_date) AS first_date, max(trade_date) AS last_date,
       min(pct_change) AS min_pct, max(pct_change) AS max_pct,
       count(*) FILTER (volume IS NULL) AS n_null_volume
FROM quotes
WHERE symbol <> '' AND symbol = trim(symbol, ' ') AND NOT regexp_matches(symbol, '[,\r\n\x00]')
GROUP BY symbol
