SELECT portfolio_id, symbol,
       CASE WHEN amount IS NULL THEN 'not_held' WHEN target IS NULL THEN 'not_listed' ELSE 'held' END
           AS status,
       coalesce(target, 0) AS target_amount, coalesce(amount, 0) AS held_amount,
       target_amount - held_amount AS trade_amount
FROM (
    SELECT portfolio_id, symbol, total_amount / n_symbols AS target FROM listed WHERE total_amount > 0
) FULL JOIN weights USING (portfolio_id, symbol)
