WITH RECURSIVE variances(portfolio_id, day_no, variance) AS (
    SELECT portfolio_id, 1::BIGINT, avg(change_bp ** 2) FROM held_days
    GROUP BY portfolio_id HAVING bool_or(change_bp <> 0)
    UNION ALL
    SELECT portfolio_id, day_no + 1, 0.94 * variance + 0.06 * change_bp ** 2
    FROM variances JOIN held_days USING (portfolio_id, day_no)
), latest AS (
    SELECT portfolio_id, arg_max(variance, day_no) AS next_variance FROM variances GROUP BY ALL
)
SELECT portfolio_id, n_dates, sqrt(next_variance) AS volatility_bp,
       -quantile_disc(change_bp * sqrt(next_variance / variance), 0.05) AS var_bp
FROM held_days JOIN variances USING (portfolio_id, day_no) JOIN latest USING (portfolio_id)
GROUP BY portfolio_id, n_dates, next_variance
