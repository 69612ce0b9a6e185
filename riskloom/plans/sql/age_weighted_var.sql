SELECT portfolio_id, n_dates, min(change_bp) FILTER (share >= 0.05) AS p05_bp,
       min(change_bp) FILTER (share >= 0.5) AS p50_bp,
       min(change_bp) FILTER (share >= 0.95) AS p95_bp
FROM (
    SELECT *, sum(mass) OVER (PARTITION BY portfolio_id ORDER BY change_bp)
                  / sum(mass) OVER (PARTITION BY portfolio_id) AS share
    FROM (SELECT *, pow(0.98, n_dates - day_no) AS mass FROM held_days)
)
GROUP BY ALL
