SELECT portfolio_id, outcome, n_losers, change_bp, holding_value FROM rebalanced_cases
