SELECT symbol, count(*) AS n_dates, round(quantile_cont(bp, 0.05), 2) AS p05_bp,
       round(quantile_cont(bp, 0.5), 2) AS p50_bp, round(quantile_cont(bp, 0.95), 2) AS p95_bp,
       p50_bp <= 0 AS is_loser
FROM (SELECT symbol, ceil(100 * return_pct - 1e-6) AS bp FROM returns)
GROUP BY symbol
