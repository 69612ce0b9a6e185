SELECT portfolio_id, symbol, weight, count(*) AS n_tail, -100 * avg(own_pct) AS loss_bp
FROM position_days
WHERE place <= ceil(n_dates / 20)
GROUP BY ALL
