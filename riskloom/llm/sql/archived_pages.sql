WITH records AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           row_number() OVER equal_payloads > 1 AS is_revisit,
           first_value(page_id) OVER equal_payloads AS first_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    WINDOW equal_payloads AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INTEGER + 1]
                        FOR i IN range(1, 160, 5)], '') AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, first_id, NULL) AS refers_to
FROM records
