-- The sizes in phrases that name a nodule. One that has an imaging plane ahead on its line is
-- passed over, and the search goes on from its second character.
WITH RECURSIVE walk AS (
    SELECT DISTINCT row_id, note_type, phrase_no, folded_phrase AS rest, 0 AS pos, 0 AS width
    FROM note_phrases JOIN word_hits USING (row_id, note_type, phrase_no)
    WHERE category = 'term'
    UNION ALL
    SELECT row_id, note_type, phrase_no, substr(rest, step + 1), pos + step, taken
    FROM (
        SELECT *,
            regexp_extract(rest, '(?is)^(.*?)(${size})', ['gap', 'hit']) AS found,
            regexp_matches(substr(rest, length(found['gap']) + 1), '(?i)^.*(axial|medial|sagittal)')
                AS guarded,
            if(guarded, 0, length(found['hit']))::INTEGER AS taken,
            (length(found['gap']) + greatest(taken, 1))::INTEGER AS step
        FROM walk
    )
    WHERE found['hit'] <> ''
)
SELECT row_id, note_type, phrase_no, 'size' AS category, pos - width AS pos, width
FROM walk
WHERE width > 0
