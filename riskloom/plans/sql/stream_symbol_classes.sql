SELECT symbol, count(*) AS n_dates, max(trade_date) AS last_date,
       quantile_disc(ceil(100 * return_pct - 1e-6)::BIGINT, 0.5) AS median_bp,
       median_bp <= 0 AS is_loser
FROM returns
GROUP BY symbol
