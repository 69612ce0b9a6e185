SELECT symbol, trade_date, ceil(100 * return_pct - 1e-6)::BIGINT AS change_bp FROM returns
