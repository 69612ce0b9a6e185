WITH closes AS (
    SELECT symbol, trade_date, close_price FROM standing_prices
    WHERE isfinite(close_price) AND close_price > 0
), lot_days AS (
    SELECT lot.*, day.trade_date, day.trade_date = min(day.trade_date) OVER (PARTITION BY lot_id) AS is_new
    FROM (
        SELECT holdings.*, close_price AS cost_close
        FROM holdings ASOF JOIN closes ON closes.symbol = holdings.symbol AND trade_date <= bought_on
        WHERE isfinite(amount)
    ) lot
    JOIN trading_days day ON day.trade_date >= bought_on
    WHERE day.trade_date <= (SELECT max(trade_date) FROM closes)
), days AS (
    SELECT portfolio_id, lot.trade_date, count(*) AS n_lots, sum(amount) AS invested,
           sum(amount * close_price / cost_close) AS market_value, sum(if(is_new, amount, 0)) AS paid_in
    FROM lot_days lot ASOF JOIN closes ON closes.symbol = lot.symbol AND closes.trade_date <= lot.trade_date
    GROUP BY ALL
)
SELECT portfolio_id, trade_date, n_lots, invested, market_value,
       product(if(base < 1, 1, greatest(0, market_value / base)))
           OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS growth
FROM (
    SELECT *, paid_in + lag(market_value, 1, 0) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS base
    FROM days
)
