SELECT portfolio_id, confidence, n_dates, -max(change_bp) AS var_bp,
       -avg(change_bp) AS shortfall_bp,
       -max(change_bp) * total_amount / 10000 AS var_dollars,
       -avg(change_bp) * total_amount / 10000 AS shortfall_dollars
FROM (SELECT *, unnest([95, 99]) AS confidence FROM held_days)
WHERE place <= ceil(n_dates * (100 - confidence) / 100)
GROUP BY portfolio_id, confidence, n_dates, total_amount
