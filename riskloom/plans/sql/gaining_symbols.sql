SELECT portfolio_id, symbol, p50_bp FROM medians WHERE p50_bp > 0
