SELECT portfolio_id, trade_date, n_rows, change_bp FROM held_days
