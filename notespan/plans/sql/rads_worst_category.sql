SELECT report_sid, exam_sid, version_no, source_note, worst_lungrad, rad_class, severity
FROM scored_rows
