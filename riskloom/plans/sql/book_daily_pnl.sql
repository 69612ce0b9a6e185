SELECT *, row_number() OVER (ORDER BY round(pnl, 6), trade_date)::INTEGER AS place,
       place <= ceil(count(*) OVER () / 20) AS in_tail
FROM (
    SELECT trade_date, count(*) AS n_symbols, sum(held) AS exposure,
           sum(held * return_pct / 100) AS pnl
    FROM (SELECT symbol, sum(amount) AS held FROM positions GROUP BY symbol)
    JOIN returns USING (symbol)
    GROUP BY trade_date
)
