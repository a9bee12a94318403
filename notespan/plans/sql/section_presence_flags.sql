SELECT report_sid, exam_sid, version_no,
    replace(any_value(sides) FILTER (category = 'size'), '#', 'S') AS size_term_flag,
    replace(any_value(sides) FILTER (category = 'rec'), '#', 'R') AS rec_flag,
    replace(any_value(sides) FILTER (category = 'rec_task'), '#', 'RT') AS rec_task_flag,
    replace(any_value(sides) FILTER (category = 'fu'), '#', 'F') AS fu_flag,
    replace(any_value(sides) FILTER (category = 'fu_time'), '#', 'FT') AS fu_time_flag,
    replace(any_value(sides) FILTER (category = 'desc'), '#', 'D') AS desc_flag,
    replace(any_value(sides) FILTER (category = 'prog'), '#', 'P') AS prog_flag,
    replace(any_value(sides) FILTER (category = 'loc'), '#', 'L') AS loc_flag,
    replace(any_value(sides) FILTER (category = 'rad'), '#', 'LR') AS rad_flag
FROM report_rows
LEFT JOIN (
    SELECT row_id, category,
        CASE WHEN max(note_type) = 'imp' THEN 'I#' WHEN min(note_type) = 'rep' THEN 'R#'
            ELSE 'I#_R#' END AS sides
    FROM counted_spans
    GROUP BY row_id, category
) USING (row_id)
GROUP BY row_id, report_sid, exam_sid, version_no
