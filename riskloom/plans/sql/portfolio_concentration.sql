SELECT portfolio_id, count(*) AS n_positions, sum(weight) AS net_weight,
       sum(abs(weight)) AS gross_weight,
       first(symbol ORDER BY abs(weight) DESC, symbol) AS largest_symbol,
       max(abs(weight)) / nullif(gross_weight, 0) AS largest_share,
       gross_weight ** 2 / nullif(sum(weight ** 2), 0) AS effective_positions
FROM weights
GROUP BY portfolio_id
