SELECT *, 1000000 / nullif(n_pairs, 0) AS pair_rate, 1000000 / nullif(n_complete, 0) AS date_rate
FROM (
    SELECT portfolio_id, n_symbols, coalesce(sum(n_quoted), 0)::BIGINT AS n_pairs,
           count(trade_date) AS n_dates,
           count(*) FILTER (n_rows >= n_symbols) AS n_complete,
           count(*) FILTER (n_rows >= n_symbols AND n_quoted < n_symbols) AS n_masked
    FROM (SELECT DISTINCT portfolio_id, n_symbols FROM listed)
    LEFT JOIN listed_days USING (portfolio_id, n_symbols)
    GROUP BY portfolio_id, n_symbols
)
