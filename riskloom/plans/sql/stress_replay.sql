WITH growths AS (
    SELECT period_id, symbol, product(greatest(0, 1 + return_pct / 100)) AS growth
    FROM history_periods JOIN returns
      ON coalesce(trade_date >= start_date, true) AND coalesce(trade_date <= end_date, true)
    GROUP BY ALL
)
SELECT period_id, portfolio_id, sum(amount) AS start_value,
       sum(amount * coalesce(growth, 1)) AS end_value,
       count(*) FILTER (growth IS NULL) AS n_unquoted
FROM history_periods CROSS JOIN positions LEFT JOIN growths USING (period_id, symbol)
GROUP BY period_id, portfolio_id
