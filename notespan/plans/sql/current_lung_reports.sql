SELECT report_sid, exam_sid, version_no, patient_sid, facility_id, radiologist_id, exam_at,
    exam_at::DATE AS exam_date, impression_text, report_text, diag_codes
FROM current_rows
