SELECT portfolio_id, trade_date, worst_bp, change_bp, breach FROM rolling_tests
