SELECT portfolio_id, count(*) AS n_scenarios, 1000000 / count(*) AS sampling_rate
FROM held_days
GROUP BY portfolio_id
