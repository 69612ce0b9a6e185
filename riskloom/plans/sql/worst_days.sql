SELECT portfolio_id, place::INTEGER AS place, trade_date, change_bp,
       total_amount + floor(total_amount * change_bp / 10000 + 0.5)::BIGINT AS holding_value,
       symbol AS worst_symbol
FROM position_days
WHERE place <= 5 AND return_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY portfolio_id, trade_date ORDER BY own_pct, symbol) = 1
