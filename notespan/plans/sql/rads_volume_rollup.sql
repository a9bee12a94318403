SELECT
    CASE grouping(network, facility_id, exam_year)
        WHEN 0 THEN 'year' WHEN 1 THEN 'facility' WHEN 3 THEN 'network' ELSE 'total' END AS grain,
    network AS network_name, facility_id, exam_year,
    count(*) AS scored,
    count(*) FILTER (severity >= 4) AS positive,
    count(*) FILTER (severity >= 5) AS suspicious,
    count(DISTINCT patient_sid) AS patient_count,
    positive / scored AS positive_rate
FROM (
    SELECT *, coalesce(network_name, 'unknown') AS network, year(exam_date)::INTEGER AS exam_year
    FROM current_scores LEFT JOIN facilities USING (facility_id)
    WHERE severity >= 1
)
GROUP BY ROLLUP (network, facility_id, exam_year)
HAVING scored > 0
