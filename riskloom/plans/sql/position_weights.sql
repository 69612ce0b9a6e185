SELECT portfolio_id, symbol, n_lots, amount, weight FROM weights
