-- The phrases of current lung reports that name and measure a nodule.
SELECT report_sid, exam_sid, patient_sid, facility_id, exam_at, note_type, phrase_no, size_mm,
    regexp_extract(places, '(right|left)[^\pL\pN_]*(upper|middle|lower)', ['side', 'level'])
        AS place,
    if(place['side'] <> '', upper(place['side'][1] || place['level'][1]) || 'L', 'unknown') AS lobe,
    CASE
        WHEN regexp_matches(descriptors, '_(sub|partly)') THEN 'subsolid'
        WHEN contains(descriptors, '_ground') THEN 'ground_glass'
        WHEN contains(descriptors, '_solid') THEN 'solid'
        ELSE 'unknown'
    END AS texture,
    coalesce(contains(descriptors, '_spicul'), false) AS spiculated,
    progressing
FROM (
    SELECT row_id, note_type, phrase_no,
        string_agg(lower(match_text), '_' ORDER BY begin_pos) FILTER (category = 'loc') AS places,
        string_agg('_' || lower(match_text)) FILTER (category = 'desc') AS descriptors,
        bool_or(category = 'prog') AS progressing
    FROM counted_spans
    GROUP BY row_id, note_type, phrase_no
    HAVING bool_or(category = 'term')
)
JOIN (
    SELECT row_id, note_type, phrase_no, max(list_max(values_mm)) AS size_mm
    FROM measured_sizes
    GROUP BY row_id, note_type, phrase_no
) USING (row_id, note_type, phrase_no)
JOIN current_rows USING (row_id)
