SELECT exam_date, facility_id, rad_class, count(*) AS row_count,
    count(*) FILTER (lungrad_compare_flag = 3) AS miscoded
FROM (SELECT DISTINCT ON (report_sid, exam_sid, version_no) * FROM scored_rows)
WHERE exam_date IS NOT NULL AND rad_class IS NOT NULL
GROUP BY exam_date, facility_id, rad_class
