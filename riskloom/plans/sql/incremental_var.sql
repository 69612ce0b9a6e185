SELECT portfolio_id, symbol, -quantile_disc(change_bp, 0.05) AS var_bp,
       -quantile_disc(ceil(100 * (change_pct - own_pct) - 1e-6)::BIGINT, 0.05) AS var_without_bp,
       var_bp - var_without_bp AS incremental_bp
FROM position_days
GROUP BY portfolio_id, symbol
