SELECT from_class, rad_class AS to_class, count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_class) AS probability,
    avg(gap) AS mean_days
FROM (
    SELECT rad_class, lag(rad_class) OVER history AS from_class,
        exam_date - lag(exam_date) OVER history AS gap
    FROM current_scores
    WHERE severity >= 1 AND patient_sid IS NOT NULL AND exam_at IS NOT NULL
    WINDOW history AS (PARTITION BY patient_sid ORDER BY exam_at, report_sid)
)
WHERE from_class IS NOT NULL
GROUP BY from_class, rad_class
