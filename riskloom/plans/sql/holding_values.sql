SELECT portfolio_id, outcome, total_amount,
       total_amount + floor(total_amount * change_bp / 10000 + 0.5)::BIGINT AS holding_value
FROM held_cases
