SELECT portfolio_id, symbol, 100 * stddev_samp(change_pct) AS volatility_bp,
       100 * covar_samp(own_pct, change_pct) / stddev_samp(change_pct) AS contribution_bp,
       covar_samp(own_pct, change_pct) / var_samp(change_pct) AS risk_share
FROM position_days
GROUP BY portfolio_id, symbol
HAVING min(change_pct) < max(change_pct)
