SELECT rad_class, count(*) AS report_count,
    count(*) FILTER (cancer_date - exam_date <= 365) AS cancer_reports,
    cancer_reports / report_count AS cancer_rate
FROM current_scores
LEFT JOIN (
    SELECT patient_sid, min(diagnosed_on) AS cancer_date
    FROM cancer_diagnoses
    WHERE cancer_site = 'LUNG'
    GROUP BY patient_sid
) USING (patient_sid)
WHERE patient_sid IS NOT NULL AND rad_class IS NOT NULL AND exam_date < DATE '2024-01-01'
    AND coalesce(cancer_date >= exam_date, true)
GROUP BY rad_class
