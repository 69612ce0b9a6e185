WITH classes AS (
    SELECT symbol, month_start, if(2 * n_up > n_dates, 'gainer', 'loser') AS class FROM symbol_months
)
SELECT *, n_symbols / sum(n_symbols) OVER (PARTITION BY month_start, from_class) AS share
FROM (
    SELECT now.month_start, now.class AS from_class, coalesce(later.class, 'absent') AS to_class,
           count(*) AS n_symbols
    FROM classes AS now
    LEFT JOIN classes AS later
      ON later.symbol = now.symbol AND later.month_start = now.month_start + INTERVAL 1 MONTH
    WHERE now.month_start < (SELECT max(month_start) FROM classes)
    GROUP BY ALL
)
