SELECT portfolio_id, symbol, trade_date, trade_date::VARCHAR || ',' || symbol AS scenario_key,
       n_rows, ceil(100 * weight * return_pct - 1e-6)::BIGINT AS change_bp
FROM weights JOIN returns USING (symbol)
