SELECT symbol, trade_date, limit_pct, min(quoted_at) AS first_at,
       count(DISTINCT update_id) AS n_updates, min(move * 100) AS worst_pct
FROM moving_updates
JOIN (SELECT symbol, quantile_disc(return_pct, 0.05) AS limit_pct FROM returns GROUP BY symbol)
    USING (symbol)
WHERE move * 100 < limit_pct
GROUP BY ALL
