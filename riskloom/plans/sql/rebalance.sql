SELECT portfolio_id, symbol, is_loser, weight FROM rebalanced
