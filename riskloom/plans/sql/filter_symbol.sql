SELECT *,
       sum(n_scenarios) OVER (PARTITION BY portfolio_id ORDER BY change_bp)
           / sum(n_scenarios) OVER (PARTITION BY portfolio_id) AS cumulative_share
FROM (
    SELECT portfolio_id, symbol, ceil(100 * return_pct / n_symbols - 1e-6)::BIGINT AS change_bp,
           count(*) AS n_scenarios
    FROM listed JOIN returns USING (symbol)
    WHERE symbol = (
        SELECT symbol FROM listed SEMI JOIN quotes USING (symbol)
        GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1
    )
    GROUP BY ALL
)
