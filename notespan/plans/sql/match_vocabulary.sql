SELECT *, rank() OVER (PARTITION BY category ORDER BY match_count DESC)::INTEGER AS wording_rank
FROM (
    SELECT category,
        trim(regexp_replace(regexp_replace(lower(match_text), '[0-9]+', '#', 'g'),
            '[\s\pZ\x0b\x1c-\x1f\x85]+', ' ', 'g')) AS wording,
        count(*) AS match_count,
        count(DISTINCT report_sid) AS report_count
    FROM listed_spans
    WHERE row_id IN (SELECT row_id FROM current_rows)
    GROUP BY ALL
)
