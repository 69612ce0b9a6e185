SELECT *, 164.4854 * sqrt(
    portfolio_beta ** 2 * (SELECT var_samp(market_pct) FROM market) + specific_variance
) AS var_bp
FROM (
    SELECT portfolio_id, sum(weight * beta) AS portfolio_beta,
           sum(weight ** 2 * residual_variance) AS specific_variance
    FROM weights JOIN market_fits USING (symbol)
    GROUP BY portfolio_id, n_symbols
    HAVING count(*) = n_symbols
)
