-- DuckDB: the words of each document that are left without its repeated twenty-word windows.
WITH words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, count(*) OVER ahead = 20 AS is_whole, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word,
        is_whole AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS is_later
    FROM windows
), judged AS (
    SELECT *, bool_or(is_later) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS is_removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
