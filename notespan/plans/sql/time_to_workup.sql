SELECT facility_id, count(*) AS report_count, count(wait) AS worked_up,
    quantile_cont(wait, 0.5) AS median_days, quantile_cont(wait, 0.9) AS p90_days
FROM (
    SELECT r.facility_id, min(e.exam_at::DATE - r.exam_date) AS wait
    FROM current_scores AS r
    LEFT JOIN rad_exams AS e ON e.patient_sid = r.patient_sid
        AND upper(trim(e.exam_status, ' ')) = 'COMPLETE'
        AND e.procedure_code IN ('PET_CT', 'LUNG_BIOPSY')
        AND e.exam_at::DATE - r.exam_date BETWEEN 1 AND 180
    WHERE r.rad_class IN ('4B', '4X') AND r.patient_sid IS NOT NULL AND r.exam_date IS NOT NULL
    GROUP BY r.report_sid, r.facility_id
)
GROUP BY facility_id
