WITH calendar AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no FROM trading_days
), steps AS (
    SELECT b AS run_date, unnest([1, 2, 3, 4]) AS step, unnest([a, a, a, b]) AS lots_at,
           unnest([a, a, b, b]) AS prices_at, unnest([a, b, b, b]) AS history_at
    FROM (
        SELECT max(trade_date) AS b, lag(max(trade_date)) OVER (ORDER BY max(trade_date)) AS a
        FROM calendar GROUP BY date_trunc('month', trade_date)
    )
    WHERE a IS NOT NULL
), lots AS (
    SELECT holdings.*, amount / close_price AS shares
    FROM holdings ASOF JOIN consolidated_closes c ON c.symbol = holdings.symbol AND trade_date <= bought_on
    WHERE isfinite(amount)
), valued AS (
    SELECT portfolio_id, run_date, step, history_at, held.symbol,
           count(*) AS n_lots, sum(shares * close_price) AS value
    FROM (SELECT * FROM lots JOIN steps ON bought_on <= lots_at) held
    ASOF JOIN consolidated_closes c ON c.symbol = held.symbol AND trade_date <= prices_at
    GROUP BY ALL
), losses AS (
    SELECT portfolio_id, run_date, step, max(n_lots) AS n_lots, 0 - quantile_disc(pnl, 0.05) AS loss
    FROM (
        SELECT portfolio_id, run_date, step, day.trade_date,
               sum(n_lots)::BIGINT AS n_lots, sum(value * coalesce(pct_change, 0) / 100) AS pnl
        FROM valued
        JOIN calendar newest ON newest.trade_date = history_at
        JOIN calendar day ON day.day_no BETWEEN newest.day_no - 249 AND newest.day_no
        LEFT JOIN consolidated_closes c ON c.symbol = valued.symbol AND c.trade_date = day.trade_date
        GROUP BY portfolio_id, run_date, step, day.trade_date
    )
    GROUP BY portfolio_id, run_date, step
)
SELECT portfolio_id, run_date, max(n_lots) AS n_lots,
       sum(if(step = 1, loss, 0)) AS old_var, sum(if(step = 2, loss, 0)) AS after_history,
       sum(if(step = 3, loss, 0)) AS after_prices, sum(if(step = 4, loss, 0)) AS new_var
FROM losses
GROUP BY portfolio_id, run_date
