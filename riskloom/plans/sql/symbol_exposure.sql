SELECT *, (long_amount - short_amount) / nullif(daily_turnover, 0) AS days_to_trade
FROM (
    SELECT symbol, count(*) AS n_portfolios, sum(greatest(dollars, 0)) AS long_amount,
           sum(least(dollars, 0)) AS short_amount,
           first(portfolio_id ORDER BY abs(dollars) DESC, portfolio_id) AS top_portfolio_id
    FROM (SELECT *, round(amount, 2) AS dollars FROM positions)
    GROUP BY symbol
) LEFT JOIN (
    SELECT symbol, avg(close_price * volume) AS daily_turnover FROM standing_prices
    WHERE isfinite(close_price) AND close_price > 0 AND volume >= 0
    GROUP BY symbol
) USING (symbol)
