SELECT *,
    if(days_between > 0 AND size_mm > prev_size_mm AND prev_size_mm > 0,
        days_between * ln(2) / (3 * ln(size_mm / prev_size_mm)), NULL) AS doubling_days
FROM (
    SELECT report_sid, lobe, patient_sid, max(n.size_mm) AS size_mm,
        lag(report_sid) OVER history AS prev_report_sid,
        lag(max(n.size_mm)) OVER history AS prev_size_mm,
        (exam_at::DATE - lag(exam_at::DATE) OVER history)::INTEGER AS days_between
    FROM phrase_nodules AS n
    WHERE lobe <> 'unknown' AND patient_sid IS NOT NULL AND exam_at IS NOT NULL
    GROUP BY report_sid, lobe, patient_sid, exam_at
    WINDOW history AS (PARTITION BY patient_sid, lobe ORDER BY exam_at, report_sid)
)
WHERE prev_report_sid IS NOT NULL
