-- The relations that the other statements in this folder build on.
WITH
quotes AS (SELECT * FROM daily_quotes WHERE isfinite(pct_change)),

returns AS (
    SELECT symbol, trade_date, sum(pct_change) AS return_pct, count(*) AS n_rows
    FROM quotes GROUP BY ALL
),

standing_prices AS (
    SELECT * FROM daily_prices
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY price_id DESC) = 1
),

newest_updates AS (
    SELECT * FROM price_updates WHERE isfinite(close_price) AND close_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY quoted_at DESC, update_id DESC
    ) = 1
),

moving_updates AS (
    SELECT *, close_price / open_price - 1 AS move FROM price_updates
    WHERE isfinite(open_price) AND open_price > 0 AND isfinite(close_price) AND close_price > 0
),

-- Lines of both kinds of file, with each field as text and as a number.
typed_lines AS (
    SELECT kind, file_name, line_no, line_text,
           list_transform(string_split(line_text, ','), lambda f: trim(f, ' ')) AS fields,
           list_transform(fields, lambda f: CASE
               WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(try_cast(f AS DOUBLE))
               THEN try_cast(f AS DOUBLE) END) AS numbers,
           CASE WHEN regexp_full_match(fields[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND fields[1] >= '0001'
                THEN try_cast(fields[1] AS DATE) END AS trade_date,
           numbers[2] AS high_price, numbers[3] AS low_price, numbers[4] AS open_price,
           numbers[5] AS close_price, numbers[7] AS adj_close,
           CASE WHEN numbers[6] = floor(numbers[6]) THEN try_cast(numbers[6] AS BIGINT) END AS volume
    FROM (SELECT 'price' AS kind, * FROM price_lines UNION ALL SELECT 'quote', * FROM quote_lines)
),

parsed_quote_lines AS (
    SELECT *, fields[8] AS symbol, numbers[9] AS pct_change,
           CASE WHEN starts_with(line_text, 'Date') THEN 'header'
                WHEN line_text = '' THEN 'empty'
                WHEN len(fields) < 9 THEN 'short'
                WHEN trade_date IS NULL THEN 'bad_date'
                WHEN fields[8] = '' THEN 'no_symbol'
                WHEN numbers[9] IS NULL THEN 'bad_return'
                ELSE 'accepted' END AS status
    FROM typed_lines WHERE kind = 'quote'
),

consolidated_closes AS (
    SELECT *, (close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) - 1) * 100
              AS pct_change
    FROM (
        SELECT symbol, trade_date, first(close ORDER BY place, price_id DESC, close DESC) AS close_price,
               arg_min(origin, place) AS source, count(DISTINCT close) AS n_closes
        FROM (
            SELECT 1, 'price_updates', symbol, trade_date, close_price, 0 FROM newest_updates
            UNION ALL SELECT 2, 'daily_prices', symbol, trade_date, close_price, price_id FROM daily_prices
            UNION ALL SELECT 3, 'daily_quotes', symbol, trade_date, close_price, 0 FROM daily_quotes
            UNION ALL SELECT 4, 'quote_lines', symbol, trade_date, close_price, 0
                      FROM parsed_quote_lines WHERE status = 'accepted'
            UNION ALL SELECT 5, 'price_lines', regexp_replace(file_name, '\.csv$', ''), trade_date, close_price, 0
                      FROM typed_lines WHERE kind = 'price' AND len(fields) >= 7 AND trade_date IS NOT NULL
        ) AS candidates(place, origin, symbol, trade_date, close, price_id)
        WHERE isfinite(close) AND close > 0
        GROUP BY symbol, trade_date
    )
),

-- Portfolios as their ticker lists define them.
list_entries AS (
    SELECT portfolio_id, total_amount, trim(entry, ' ') AS symbol
    FROM (SELECT *, unnest(string_split(ticker_list, ',')) AS entry FROM portfolios)
    WHERE trim(entry, ' ') <> ''
),

listed AS (
    SELECT *, count(*) OVER (PARTITION BY portfolio_id) AS n_symbols
    FROM (SELECT DISTINCT * FROM list_entries)
),

listed_days AS (
    SELECT portfolio_id, n_symbols, trade_date,
           count(*) AS n_rows, count(DISTINCT symbol) AS n_quoted
    FROM listed JOIN quotes USING (symbol) GROUP BY ALL
),

medians AS (
    SELECT portfolio_id, total_amount, n_symbols, symbol,
           quantile_disc(ceil(100 * return_pct / n_symbols - 1e-6)::BIGINT, 0.5) AS p50_bp
    FROM listed JOIN returns USING (symbol) WHERE total_amount > 0 GROUP BY ALL
),

rebalanced AS (
    SELECT *, CASE WHEN is_loser THEN 1 / (2 * n_symbols)
                   ELSE (1 - n_losers / (2 * n_symbols)) / (n_symbols - n_losers) END AS weight
    FROM (
        SELECT *, p50_bp <= 0 AS is_loser, count(*) FILTER (p50_bp <= 0) OVER own AS n_losers
        FROM medians WINDOW own AS (PARTITION BY portfolio_id) QUALIFY count(*) OVER own = n_symbols
    )
),

rebalanced_cases AS (
    SELECT *, total_amount + floor(total_amount * change_bp / 10000 + 0.5)::BIGINT AS holding_value
    FROM (
        SELECT portfolio_id, total_amount, n_losers,
               unnest(['worst', 'most_likely', 'best']) AS outcome,
               unnest(quantile_disc(bp, [0.05, 0.5, 0.95])) AS change_bp
        FROM (
            SELECT portfolio_id, total_amount, n_losers,
                   ceil(100 * sum(weight * pct_change) - 1e-6)::BIGINT AS bp
            FROM rebalanced JOIN quotes USING (symbol)
            GROUP BY portfolio_id, total_amount, n_losers, n_symbols, trade_date
            HAVING count(*) >= n_symbols
        )
        GROUP BY portfolio_id, total_amount, n_losers
    )
),

report AS (
    SELECT portfolio_id, line_no, outcome, dollars,
           printf(sentence, portfolio_id, dollars) AS line_text
    FROM (
        SELECT portfolio_id, outcome, holding_value AS dollars FROM rebalanced_cases
        UNION SELECT portfolio_id, 'investment', total_amount FROM rebalanced_cases
    ) JOIN (VALUES
        (1, 'investment', 'Portfolio %d has $%d invested.'),
        (2, 'worst', 'In the worst case, portfolio %d is worth $%d a day later.'),
        (3, 'most_likely', 'Most likely, portfolio %d is worth $%d a day later.'),
        (4, 'best', 'In the best case, portfolio %d is worth $%d a day later.')
    ) AS wording(line_no, outcome, sentence) USING (outcome)
),

-- Portfolios as they are actually held.
positions AS (
    SELECT portfolio_id, symbol, count(*) AS n_lots, sum(amount) AS amount
    FROM holdings WHERE isfinite(amount) GROUP BY ALL
),

weights AS (
    SELECT positions.*, total_amount, amount / total_amount AS weight,
           count(*) OVER (PARTITION BY portfolio_id) AS n_symbols
    FROM positions JOIN portfolios USING (portfolio_id) WHERE total_amount > 0
),

held_days AS (
    SELECT *,
           count(*) OVER (PARTITION BY portfolio_id) AS n_dates,
           row_number() OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS day_no,
           row_number() OVER (PARTITION BY portfolio_id ORDER BY change_bp, trade_date) AS place
    FROM (
        SELECT portfolio_id, total_amount, trade_date, count(*) AS n_rows,
               sum(weight * pct_change) AS change_pct,
               ceil(100 * sum(weight * pct_change) - 1e-6)::BIGINT AS change_bp
        FROM weights JOIN quotes USING (symbol)
        WHERE portfolio_id NOT IN (SELECT portfolio_id FROM weights ANTI JOIN quotes USING (symbol))
        GROUP BY portfolio_id, total_amount, n_symbols, trade_date
        HAVING count(*) >= n_symbols
    )
),

-- Every position on every complete date; return_pct is null where a repeat hides a missing quote.
position_days AS (
    SELECT held_days.*, symbol, weight, return_pct, weight * coalesce(return_pct, 0) AS own_pct
    FROM held_days JOIN weights USING (portfolio_id) LEFT JOIN returns USING (symbol, trade_date)
),

held_cases AS (
    SELECT portfolio_id, total_amount, unnest(['worst', 'most_likely', 'best']) AS outcome,
           unnest(quantile_disc(change_bp, [0.05, 0.5, 0.95])) AS change_bp
    FROM held_days GROUP BY portfolio_id, total_amount
),

rolling_tests AS (
    SELECT portfolio_id, trade_date, worst_bp, change_bp, change_bp < worst_bp AS breach
    FROM (
        SELECT *, quantile_disc(change_bp, 0.05) OVER (
            PARTITION BY portfolio_id ORDER BY trade_date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING
        ) AS worst_bp
        FROM held_days
    )
    WHERE day_no > 250
),

-- The market as a whole.
symbol_months AS (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n_dates,
           count(*) FILTER (return_pct > 0) AS n_up,
           product(greatest(0, 1 + return_pct / 100)) AS growth
    FROM returns GROUP BY ALL
),

market AS (SELECT trade_date, avg(return_pct) AS market_pct FROM returns GROUP BY ALL),

market_fits AS (
    SELECT symbol, n_dates, alpha, beta,
           sum((return_pct - alpha - beta * market_pct) ** 2) / (n_dates - 2) AS residual_variance
    FROM (
        SELECT symbol, count(*) AS n_dates, regr_intercept(return_pct, market_pct) AS alpha,
               regr_slope(return_pct, market_pct) AS beta
        FROM returns JOIN market USING (trade_date)
        GROUP BY symbol HAVING count(*) >= 20 AND min(market_pct) < max(market_pct)
    ) JOIN returns USING (symbol) JOIN market USING (trade_date)
    GROUP BY symbol, n_dates, alpha, beta
),

pair_statistics AS (
    SELECT symbol_a, symbol_b, n_portfolios, count(*) AS n_dates,
           covar_samp(a.return_pct, b.return_pct) AS covariance,
           CASE WHEN min(a.return_pct) < max(a.return_pct) AND min(b.return_pct) < max(b.return_pct)
                THEN corr(a.return_pct, b.return_pct) END AS correlation
    FROM (
        SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_portfolios
        FROM listed a JOIN listed b ON a.portfolio_id = b.portfolio_id AND a.symbol < b.symbol
        GROUP BY ALL
    )
    JOIN returns a ON a.symbol = symbol_a
    JOIN returns b ON b.symbol = symbol_b AND b.trade_date = a.trade_date
    GROUP BY symbol_a, symbol_b, n_portfolios
)
