SELECT facility_id,
    count(*) AS row_count,
    count(*) FILTER (regexp_full_match(coalesce(impression_text, ''), blank)) AS blank_impressions,
    count(*) FILTER (regexp_full_match(coalesce(report_text, ''), blank)) AS blank_reports,
    count(*) FILTER (diag_codes IS NULL) AS null_code_lists,
    count(*) FILTER (e.exam_sid IS NULL) AS unknown_exams,
    count(*) FILTER (p.patient_sid IS NULL) AS unknown_patients,
    count(*) FILTER (loaded_at > exam_at + INTERVAL 168 HOURS) AS late_rows,
    max(length(report_text))::INTEGER AS max_report_chars
FROM (SELECT *, '[\s\pZ\x0b\x1c-\x1f\x85]*' AS blank FROM rad_reports) AS r
LEFT JOIN (SELECT DISTINCT exam_sid FROM rad_exams) AS e ON r.exam_sid = e.exam_sid
LEFT JOIN (SELECT patient_sid FROM patients) AS p ON r.patient_sid = p.patient_sid
GROUP BY facility_id
