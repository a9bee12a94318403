-- Every delivered row, with a number that tells even exact copies apart.
SELECT row_number() OVER () AS row_id, *, imp_hit OR rep_hit AS is_lung
FROM (
    SELECT *,
        'lung|pulmonary|pneumon|bronch|alveo|pleura|respir' AS stems,
        coalesce(regexp_matches(impression_text, stems, 'i'), false) AS imp_hit,
        coalesce(regexp_matches(report_text, stems, 'i'), false) AS rep_hit
    FROM rad_reports
)
