SELECT portfolio_id, symbol, n_symbols, total_amount / n_symbols AS amount, 1 / n_symbols AS weight
FROM listed
WHERE total_amount > 0
