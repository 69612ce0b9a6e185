SELECT trade_date::VARCHAR || ',' || symbol AS scenario_key, trade_date, symbol FROM returns
