WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT node, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT node, doc_id,
           string_agg(word, ' ') OVER (PARTITION BY node ORDER BY place ROWS 4 PRECEDING) AS shingle
    FROM words QUALIFY place >= least(n_words, 5)
), sizes AS (
    SELECT node, count(*) AS size FROM shingles GROUP BY node
), shared AS (
    SELECT a.node, b.node AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle)
    WHERE a.node != b.node AND a.doc_id IS NOT NULL AND b.doc_id IS NOT NULL
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.node, other
    FROM shared JOIN sizes a ON a.node = shared.node JOIN sizes b ON b.node = other
    WHERE 100 * n_shared >= 75 * (a.size + b.size - n_shared)
), reached(node, reached_id) AS (
    SELECT node, doc_id FROM texts
    UNION
    SELECT other, reached_id FROM reached JOIN links USING (node)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached_id) AS component_id,
       doc_id IS NOT DISTINCT FROM min(reached_id) AS kept
FROM texts JOIN reached USING (node) LEFT JOIN sizes USING (node)
GROUP BY node, doc_id, size
