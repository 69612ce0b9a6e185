WITH sized AS (
    SELECT portfolio_id, portfolios.total_amount, number_of_stocks, count(symbol) AS n_symbols
    FROM portfolios LEFT JOIN listed USING (portfolio_id) GROUP BY ALL
), plain(portfolio_id, problem) AS (
    SELECT portfolio_id, 'bad_amount' FROM sized WHERE coalesce(total_amount, 0) <= 0
    UNION ALL
    SELECT portfolio_id, 'no_symbols' FROM sized WHERE n_symbols = 0
    UNION ALL
    SELECT portfolio_id, 'count_mismatch' FROM sized WHERE number_of_stocks IS DISTINCT FROM n_symbols
    UNION ALL
    SELECT portfolio_id, 'no_complete_date' FROM sized
    WHERE n_symbols > 0
      AND portfolio_id NOT IN (SELECT portfolio_id FROM listed_days WHERE n_rows >= n_symbols)
), at_fault(portfolio_id, problem, symbol) AS (
    SELECT portfolio_id, 'repeated_symbol', symbol FROM list_entries
    GROUP BY portfolio_id, symbol HAVING count(*) > 1
    UNION ALL
    SELECT portfolio_id, 'missing_history', symbol FROM listed ANTI JOIN quotes USING (symbol)
    UNION ALL
    SELECT portfolio_id, 'duplicate_quotes', symbol FROM listed
    WHERE symbol IN (SELECT symbol FROM returns WHERE n_rows > 1)
)
SELECT portfolio_id, problem, []::VARCHAR[] AS symbols FROM plain
UNION ALL
SELECT portfolio_id, problem, list(symbol ORDER BY symbol) FROM at_fault GROUP BY ALL
