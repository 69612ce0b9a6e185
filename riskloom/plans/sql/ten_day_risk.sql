SELECT portfolio_id, count(*) AS n_stretches, quantile_disc(dollars, 0.05) AS worst_value,
       quantile_disc(dollars, 0.5) AS likely_value, quantile_disc(dollars, 0.95) AS best_value
FROM (
    SELECT *, total_amount * product(greatest(0, 1 + change_bp / 10000)) OVER (
        PARTITION BY portfolio_id ORDER BY trade_date ROWS 9 PRECEDING
    ) AS dollars
    FROM held_days
)
WHERE day_no >= 10
GROUP BY portfolio_id
