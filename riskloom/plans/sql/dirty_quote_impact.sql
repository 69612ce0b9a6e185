WITH distances AS (
    SELECT *, pct - median(pct) OVER (PARTITION BY symbol) AS distance
    FROM (SELECT symbol, trade_date, avg(pct_change) AS pct FROM quotes GROUP BY ALL)
), cleaned AS (
    SELECT * FROM distances
    WINDOW own AS (PARTITION BY symbol)
    QUALIFY count(*) OVER own < 20
         OR median(abs(distance)) OVER own = 0
         OR abs(distance) <= 6 * 1.4826 * median(abs(distance)) OVER own
), clean_days AS (
    SELECT portfolio_id, ceil(100 * sum(weight * pct) - 1e-6)::BIGINT AS change_bp,
           count(*) OVER (PARTITION BY portfolio_id) AS n_dates,
           row_number() OVER (PARTITION BY portfolio_id ORDER BY change_bp) AS place
    FROM weights JOIN cleaned USING (symbol)
    GROUP BY portfolio_id, n_symbols, trade_date
    HAVING count(*) = n_symbols
)
SELECT * FROM (
    SELECT portfolio_id, n_dates, -max(change_bp) AS var_bp, -avg(change_bp) AS shortfall_bp
    FROM held_days WHERE place <= ceil(n_dates / 20) GROUP BY ALL
) LEFT JOIN (
    SELECT portfolio_id, n_dates AS clean_n_dates, -max(change_bp) AS clean_var_bp,
           -avg(change_bp) AS clean_shortfall_bp
    FROM clean_days WHERE place <= ceil(n_dates / 20) GROUP BY ALL
) USING (portfolio_id)
