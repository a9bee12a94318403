-- DuckDB: each page's payload, and whether it is stored or revisits another page.
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        CASE WHEN strlen(payload) >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
    IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
