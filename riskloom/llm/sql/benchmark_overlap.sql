WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT true, NULL, item_id::VARCHAR, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), words AS (
    SELECT row_id, is_item, item_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT row_id, is_item, item_id, size, place - size + 1 AS first,
           string_agg(word, ' ') OVER (PARTITION BY row_id, size ORDER BY place ROWS size - 1 PRECEDING) AS content
    FROM words JOIN sizes ON NOT is_item OR size = least(n_words, 10)
    QUALIFY place >= size
), hits AS (
    SELECT doc.row_id, item.item_id, unnest(range(doc.first, doc.first + doc.size)) AS word
    FROM windows doc JOIN windows item USING (content)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN (
    SELECT row_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY row_id
) USING (row_id)
WHERE NOT is_item
