SELECT symbol, trade_date, high_price, low_price, open_price, close_price, volume, adj_close,
       update_id
FROM (
    SELECT * FROM newest_updates
    UNION ALL BY NAME
    SELECT * FROM standing_prices ANTI JOIN newest_updates USING (symbol, trade_date)
)
