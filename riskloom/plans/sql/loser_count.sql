SELECT DISTINCT portfolio_id, n_symbols, n_losers FROM rebalanced
