-- Per size of the first nodule, how many patients' follow-up ends on each day after it, and how.
SELECT size_band, (last_day - exam_date)::INTEGER AS follow_days,
    sum(count(*)) OVER (PARTITION BY size_band ORDER BY follow_days DESC)::BIGINT AS at_risk,
    count(*) FILTER (last_day = cancer_date) AS cancers,
    count(*) FILTER (last_day = death_date AND last_day IS DISTINCT FROM cancer_date) AS deaths,
    count(*) - cancers - deaths AS censored
FROM (
    SELECT *, least(cancer_date, death_date, DATE '2024-12-31') AS last_day
    FROM largest_nodules
    LEFT JOIN (SELECT patient_sid, death_date FROM patients) USING (patient_sid)
    LEFT JOIN (
        SELECT patient_sid, min(diagnosed_on) AS cancer_date
        FROM cancer_diagnoses
        WHERE cancer_site = 'LUNG'
        GROUP BY patient_sid
    ) USING (patient_sid)
    WHERE patient_sid IS NOT NULL AND exam_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_sid ORDER BY exam_date, report_sid) = 1
)
WHERE last_day >= exam_date
GROUP BY size_band, follow_days
