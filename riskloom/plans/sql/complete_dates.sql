SELECT portfolio_id, trade_date FROM listed_days WHERE n_rows >= n_symbols
