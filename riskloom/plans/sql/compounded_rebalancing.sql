WITH RECURSIVE moves AS (
    SELECT symbol, month_start, dense_rank() OVER (ORDER BY month_start) AS month_no,
           coalesce(growth, 1) AS growth, coalesce(2 * n_up > n_dates, false) AS gains
    FROM (SELECT DISTINCT symbol FROM symbol_months)
    CROSS JOIN (SELECT DISTINCT month_start FROM symbol_months)
    LEFT JOIN symbol_months USING (symbol, month_start)
), states(portfolio_id, symbol, month_no, month_start, n_losers, cash, amount, untraded) AS (
    SELECT portfolio_id, symbol, 0::BIGINT, NULL::DATE, 0::BIGINT, 0::DOUBLE,
           total_amount / n_symbols, total_amount / n_symbols
    FROM rebalanced
    UNION ALL
    SELECT portfolio_id, symbol, month_no, month_start, n_losers, if(n_gainers > 0, 0, raised),
           if(gains, grown + raised / n_gainers, grown / 2), untraded
    FROM (
        SELECT portfolio_id, moves.symbol, moves.month_no, moves.month_start, gains,
               amount * growth AS grown, untraded * growth AS untraded,
               count(*) FILTER (gains) OVER own AS n_gainers,
               count(*) FILTER (NOT gains) OVER own AS n_losers,
               cash + sum(if(gains, 0, amount * growth / 2)) OVER own AS raised
        FROM states JOIN moves ON moves.symbol = states.symbol AND moves.month_no = states.month_no + 1
        WINDOW own AS (PARTITION BY portfolio_id)
    )
)
SELECT portfolio_id, month_start, n_losers, max(cash) AS cash,
       max(cash) + sum(amount) AS total_value, sum(untraded) AS hold_value
FROM states
WHERE month_no > 0
GROUP BY portfolio_id, month_start, n_losers
