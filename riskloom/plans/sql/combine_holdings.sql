SELECT portfolio_id, symbol, if(is_loser, 'loser', 'gainer') AS side,
       total_amount * weight AS new_amount
FROM rebalanced
