SELECT report_sid, exam_sid, version_no, worst_lungrad, lungrad_compare_flag FROM scored_rows
