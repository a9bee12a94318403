-- The largest nodule of each current lung report.
SELECT report_sid, exam_sid, patient_sid, facility_id, exam_at::DATE AS exam_date, size_mm,
    CASE WHEN size_mm < 6 THEN 'under_6' WHEN size_mm < 8 THEN '6_to_8'
        WHEN size_mm < 15 THEN '8_to_15' ELSE 'from_15' END AS size_band,
    lobe, texture, spiculated, count(*) OVER (PARTITION BY report_sid)::INTEGER AS record_count
FROM phrase_nodules
QUALIFY row_number() OVER (PARTITION BY report_sid ORDER BY size_mm DESC, note_type, phrase_no) = 1
