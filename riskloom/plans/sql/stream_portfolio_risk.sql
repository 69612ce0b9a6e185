SELECT portfolio_id, n_dates, quantile_disc(dollars, 0.05) AS worst_value,
       quantile_disc(dollars, 0.5) AS likely_value, quantile_disc(dollars, 0.95) AS best_value
FROM (
    SELECT *, total_amount + floor(total_amount * change_bp / 10000 + 0.5)::BIGINT AS dollars
    FROM held_days
)
GROUP BY ALL
