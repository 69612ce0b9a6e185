SELECT portfolio_id, count(*) FILTER (capacity IS NULL) AS n_untraded,
       max(abs(amount) / capacity) AS days_to_close,
       first(symbol ORDER BY abs(amount) / capacity DESC, symbol) FILTER (capacity IS NOT NULL)
           AS slowest_symbol,
       sum(greatest(abs(amount) - capacity, 0)) AS left_after_one_day
FROM positions LEFT JOIN (
    SELECT symbol, nullif(0.1 * avg(close_price * volume), 0) AS capacity FROM standing_prices
    WHERE isfinite(close_price) AND close_price > 0 AND volume >= 0
    GROUP BY symbol
) USING (symbol)
GROUP BY portfolio_id
