SELECT symbol, trade_date, count(*) AS n_rows, min(pct_change) AS min_pct,
       max(pct_change) AS max_pct, min_pct <> max_pct AS conflicting, sum(pct_change) AS summed_pct,
       (SELECT count(*) FROM listed WHERE listed.symbol = quotes.symbol) AS n_portfolios
FROM quotes
GROUP BY symbol, trade_date
HAVING count(*) > 1
