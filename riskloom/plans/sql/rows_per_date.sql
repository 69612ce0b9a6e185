SELECT portfolio_id, n_symbols, trade_date, n_rows FROM listed_days
