SELECT patient_sid, min(exam_date) OVER patient AS first_date, report_sid AS latest_report_sid,
    exam_date AS latest_date, rad_class AS latest_class,
    arg_max(rad_class, severity) OVER patient AS worst_class
FROM scored_rows
WHERE severity >= 1 AND patient_sid IS NOT NULL AND exam_at IS NOT NULL
WINDOW patient AS (PARTITION BY patient_sid)
QUALIFY row_number() OVER (
    patient ORDER BY exam_at DESC, report_sid DESC, version_no DESC, severity DESC) = 1
