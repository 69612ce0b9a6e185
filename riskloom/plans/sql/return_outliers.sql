SELECT symbol, trade_date, return_pct, (return_pct - m) / (1.4826 * d) AS score
FROM (
    SELECT *, median(abs(return_pct - m)) OVER (PARTITION BY symbol) AS d
    FROM (
        SELECT *, median(return_pct) OVER (PARTITION BY symbol) AS m FROM returns
        QUALIFY count(*) OVER (PARTITION BY symbol) >= 20
    )
)
WHERE d > 0 AND abs(score) > 6
