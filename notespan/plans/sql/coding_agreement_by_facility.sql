SELECT *,
    if(agreement IS NULL, NULL, rank() OVER (ORDER BY agreement DESC NULLS LAST))::INTEGER
        AS agreement_rank
FROM (
    SELECT facility_id, facility_name,
        count(*) FILTER (lungrad_compare_flag = 0) AS neither,
        count(*) FILTER (lungrad_compare_flag = 1) AS code_only,
        count(*) FILTER (lungrad_compare_flag = 2) AS agreed,
        count(*) FILTER (lungrad_compare_flag = 3) AS disagreed,
        count(*) FILTER (lungrad_compare_flag = 4) AS text_only,
        agreed / nullif(agreed + disagreed, 0) AS agreement,
        (agreed + disagreed) / nullif(agreed + disagreed + text_only, 0) AS completeness
    FROM current_scores LEFT JOIN facilities USING (facility_id)
    GROUP BY facility_id, facility_name
)
