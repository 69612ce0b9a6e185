SELECT portfolio_id, var_bp, sum(own_bp)::BIGINT AS standalone_bp,
       standalone_bp - var_bp AS benefit_bp
FROM (
    SELECT portfolio_id, -quantile_disc(change_bp, 0.05) AS var_bp,
           -quantile_disc(ceil(100 * own_pct - 1e-6)::BIGINT, 0.05) AS own_bp
    FROM position_days GROUP BY portfolio_id, symbol
)
GROUP BY portfolio_id, var_bp
