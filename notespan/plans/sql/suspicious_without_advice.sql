SELECT report_sid, r.patient_sid, r.facility_id, r.exam_date, rad_class, size_mm,
    CASE WHEN severity >= 5 AND size_mm >= 8 THEN 'both' WHEN severity >= 5 THEN 'category'
        ELSE 'size' END AS reason
FROM current_scores AS r LEFT JOIN largest_nodules USING (report_sid)
WHERE (severity >= 5 OR size_mm >= 8)
    AND row_id NOT IN (SELECT row_id FROM counted_spans WHERE category IN ('rec', 'fu'))
