SELECT report_sid, exam_sid, version_no, note_type, begin_pos, match_text, rad_label, rad_class,
    severity
FROM rads_statements JOIN rads_classes USING (severity)
