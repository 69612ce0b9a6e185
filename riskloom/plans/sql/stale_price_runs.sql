SELECT symbol, min(trade_date) AS run_start, max(trade_date) AS run_end, count(*) AS n_days,
       max(trade_date) = max(last_date) AS ongoing
FROM (
    SELECT *, max(trade_date) OVER (PARTITION BY symbol) AS last_date,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
               - row_number() OVER (PARTITION BY symbol, return_pct = 0 ORDER BY trade_date) AS run
    FROM returns
)
WHERE return_pct = 0
GROUP BY symbol, run
HAVING count(*) >= 3
