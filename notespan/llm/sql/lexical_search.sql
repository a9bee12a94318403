-- DuckDB: the ten documents with the highest integer BM25 score for each benchmark item.
WITH split AS (
    SELECT doc_id, item_id, is_item, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id, text, true AS is_item FROM benchmark)
),
postings AS (
    SELECT doc_id, term, count(*) AS tf,
        sum(count(*)) OVER (PARTITION BY doc_id) AS length,
        count(*) OVER (PARTITION BY term) AS holders
    FROM split WHERE NOT is_item GROUP BY doc_id, term
),
corpus AS (SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS terms FROM postings),
scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * documents + 2)::DOUBLE / (2 * holders + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * length * documents // terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM split WHERE is_item) JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
