-- The matches that the main extraction reports: tasks need a recommendation, intervals a follow-up.
SELECT * FROM counted_spans
WHERE row_id IN (SELECT row_id FROM report_rows WHERE is_lung)
QUALIFY CASE category
    WHEN 'rec_task' THEN bool_or(category = 'rec') OVER (PARTITION BY row_id)
    WHEN 'fu_time' THEN bool_or(category = 'fu') OVER (PARTITION BY row_id)
    ELSE true
END
