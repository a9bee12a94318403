SELECT exam_sid, report_sid, count(*) AS row_count, count(DISTINCT version_no) AS version_count,
    max(version_no) AS latest_version,
    CASE WHEN exam_sid IS NULL THEN 'null_key' WHEN version_count > 1 THEN 'versions' ELSE 'copies'
    END AS problem
FROM rad_reports
GROUP BY exam_sid, report_sid
HAVING row_count > 1 OR exam_sid IS NULL
