SELECT portfolio_id, symbol, n_symbols FROM listed
