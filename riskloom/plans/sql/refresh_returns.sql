WITH old_closes AS (
    SELECT symbol, trade_date, close_price FROM standing_prices WHERE isfinite(close_price)
), both_versions AS (
    SELECT symbol, trade_date, is_new,
           (close_price / nullif(lag(close_price) OVER by_date, 0) - 1) * 100 AS pct_change
    FROM (
        SELECT *, false AS is_new FROM old_closes
        UNION ALL
        SELECT symbol, trade_date, coalesce(u.close_price, o.close_price), true
        FROM old_closes o FULL JOIN newest_updates u USING (symbol, trade_date)
    )
    WINDOW by_date AS (PARTITION BY is_new, symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, if(old_pct_change IS NULL, 'insert', 'update') AS change_type,
       old_pct_change, new_pct_change
FROM (
    SELECT symbol, trade_date, max(pct_change) FILTER (NOT is_new) AS old_pct_change,
           max(pct_change) FILTER (is_new) AS new_pct_change
    FROM both_versions GROUP BY ALL
)
WHERE new_pct_change IS NOT NULL AND coalesce(abs(new_pct_change - old_pct_change) > 1e-9, true)
