SELECT portfolio_id, count(*) AS n_dates, avg(change_bp) AS mean_bp,
       stddev_samp(change_bp) AS stddev_bp, 1.644854 * stddev_bp - mean_bp AS normal_var_bp,
       -quantile_disc(change_bp, 0.05) AS historical_var_bp,
       sqrt(252) * mean_bp / nullif(stddev_bp, 0) AS return_to_risk
FROM held_days
GROUP BY portfolio_id
HAVING count(*) >= 2
