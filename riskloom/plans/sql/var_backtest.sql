SELECT portfolio_id, n AS n_tests, x AS n_breaches, n_repeats,
       round(2 * (if(x = 0, 0, x * ln(x / (0.05 * n)))
                  + if(x = n, 0, (n - x) * ln((n - x) / (0.95 * n)))), 6) AS statistic,
       statistic > 3.841 AS rejected
FROM (
    SELECT portfolio_id, count(*) AS n, count(*) FILTER (breach) AS x,
           count(*) FILTER (breach AND after_breach) AS n_repeats
    FROM (
        SELECT *, lag(breach) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS after_breach
        FROM rolling_tests
    )
    GROUP BY portfolio_id
)
