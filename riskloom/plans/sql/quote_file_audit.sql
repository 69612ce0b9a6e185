SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'header') AS n_headers,
       count(*) FILTER (status = 'empty') AS n_empty,
       count(*) FILTER (status = 'short') AS n_short,
       count(*) FILTER (status = 'bad_date') AS n_bad_date,
       count(*) FILTER (status = 'no_symbol') AS n_no_symbol,
       count(*) FILTER (status = 'bad_return') AS n_bad_return,
       count(*) FILTER (status = 'accepted') AS n_accepted,
       count(DISTINCT symbol) FILTER (status = 'accepted') AS n_symbols,
       min(trade_date) FILTER (status = 'accepted') AS first_date,
       max(trade_date) FILTER (status = 'accepted') AS last_date
FROM parsed_quote_lines
GROUP BY file_name
