-- Every row with its worst Lung-RADS category and that category's agreement with the codes.
SELECT * EXCLUDE (rad_label), rad_label AS worst_lungrad, exam_at::DATE AS exam_date,
    coalesce(lower(array_to_string(codes, chr(10))), '') AS all_codes,
    CASE
        WHEN rad_label IS NULL THEN if(contains(all_codes, 'lungrad'), 1, 0)
        WHEN contains(all_codes, lower(rad_label)) THEN 2
        ELSE if(contains(all_codes, 'lungrad'), 3, 4)
    END AS lungrad_compare_flag
FROM standard_codes
LEFT JOIN (
    SELECT row_id, min(note_type) AS source_note,
        max(s.severity) FILTER (note_type = 'imp') AS imp_severity,
        max(s.severity) FILTER (note_type = 'rep') AS rep_severity,
        coalesce(imp_severity, rep_severity) AS severity
    FROM rads_statements AS s
    GROUP BY row_id
) USING (row_id)
LEFT JOIN rads_classes USING (severity)
