SELECT portfolio_id, trade_date, count(*) AS n_priced, n_symbols - count(*) AS n_unpriced,
       sum(amount * move) AS pnl
FROM (SELECT *, count(*) OVER (PARTITION BY portfolio_id) AS n_symbols FROM positions)
JOIN (
    SELECT * FROM moving_updates
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY quoted_at DESC, update_id DESC
    ) = 1
) USING (symbol)
GROUP BY portfolio_id, trade_date, n_symbols
