SELECT portfolio_id, symbol, p50_bp AS median_bp, is_loser, n_losers,
       total_amount / n_symbols AS old_amount,
       CASE WHEN is_loser THEN -old_amount / 2
            ELSE old_amount * n_losers / (2 * (n_symbols - n_losers)) END AS trade_amount,
       old_amount + trade_amount AS new_amount,
       new_amount / total_amount AS new_weight
FROM rebalanced
