SELECT r.report_sid, r.exam_sid, r.version_no, r.patient_sid, r.rad_class,
    e.exam_sid AS closing_exam_sid, (e.exam_at::DATE - r.exam_date)::INTEGER AS days_to_close
FROM scored_rows AS r
LEFT JOIN rad_exams AS e ON e.patient_sid = r.patient_sid
    AND upper(trim(e.exam_status, ' ')) = 'COMPLETE'
    AND e.procedure_code IN ('LDCT_CHEST', 'CT_CHEST', 'PET_CT', 'LUNG_BIOPSY')
    AND e.exam_at::DATE - r.exam_date BETWEEN 1 AND 365
WHERE r.severity >= 4 AND r.patient_sid IS NOT NULL AND r.exam_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY r.report_sid, r.exam_sid, r.version_no ORDER BY e.exam_at, e.exam_sid) = 1
