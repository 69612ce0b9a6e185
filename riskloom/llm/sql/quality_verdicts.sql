WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, text,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), words AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT row_id, place - 7 AS first,
           string_agg(word, ' ') OVER (PARTITION BY row_id ORDER BY place ROWS 7 PRECEDING) AS content
    FROM words QUALIFY place >= 8
), repeats AS (
    SELECT row_id, count(DISTINCT place) AS n_repeated
    FROM (SELECT row_id, unnest(range(first, first + 8)) AS place
          FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, content) > 1))
    GROUP BY row_id
), measures AS (
    SELECT doc_id, text, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeated, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (row_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT (base_failed
            OR 100 * n_symbols > 25 * n_words
            OR word_chars NOT BETWEEN 2 * n_words AND 12 * n_words
            OR 100 * n_dup_lines > 50 * n_lines
            OR 100 * len(regexp_extract_all(text, '[^\x20\x09-\x0D\p{L}\p{M}]')) > 40 * word_chars
            OR 100 * len(regexp_extract_all(text, '\p{Lu}')) > 40 * word_chars
            OR 100 * len(regexp_extract_all(text, '(?m)^ *[-*•] ')) > 90 * n_lines
            OR 100 * len(regexp_extract_all(text, '(?m)(\.\.\.|…)\r?$')) > 30 * n_lines
            OR 100 * len(regexp_extract_all(text, '\x{FFFD}')) > word_chars
            OR contains(lower(text), 'lorem ipsum')) AS kept
FROM measures
