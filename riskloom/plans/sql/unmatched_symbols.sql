SELECT symbol, if(quoted IS NULL, 'no_history', 'unused') AS status,
       coalesce(lists, 0) AS n_portfolios, coalesce(lots, 0) AS n_lots,
       coalesce(quoted, 0) AS n_quotes
FROM (SELECT symbol, count(*) AS lists FROM listed GROUP BY symbol)
FULL JOIN (SELECT symbol, count(*) AS lots FROM holdings GROUP BY symbol) USING (symbol)
FULL JOIN (SELECT symbol, count(*) AS quoted FROM quotes GROUP BY symbol) USING (symbol)
WHERE quoted IS NULL OR (lists IS NULL AND lots IS NULL)
