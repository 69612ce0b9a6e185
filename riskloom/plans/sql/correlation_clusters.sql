WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS reached, unnest([symbol_b, symbol_a]) AS neighbour
    FROM pair_statistics WHERE n_dates >= 60 AND correlation >= 0.7
), reach(symbol, reached) AS (
    SELECT DISTINCT symbol, symbol FROM returns
    UNION
    SELECT symbol, neighbour FROM reach JOIN links USING (reached)
)
SELECT symbol, min(reached) AS cluster_name, count(*) AS cluster_size FROM reach GROUP BY symbol
