-- The phrases of every text, as written and folded.
SELECT row_id, report_sid, exam_sid, version_no, note_type, phrase_no, phrase_begin, folded_phrase,
    substr(text, phrase_begin + 1, length(folded_phrase)) AS phrase_text
FROM (
    SELECT *,
        coalesce(sum(length(folded_phrase) + length(stop)) OVER (
            PARTITION BY row_id, note_type ORDER BY phrase_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::INTEGER AS phrase_begin
    FROM (
        SELECT * EXCLUDE (folded, parts), unnest(parts) AS folded_phrase,
            unnest(regexp_extract_all(folded, '\.\s+')) AS stop,
            generate_subscripts(parts, 1)::INTEGER AS phrase_no
        FROM (SELECT *, string_split_regex(folded, '\.\s+') AS parts FROM note_texts)
    )
)
