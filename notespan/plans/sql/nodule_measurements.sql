SELECT report_sid, exam_sid, version_no, note_type, begin_pos, match_text,
    len(values_mm)::INTEGER AS value_count,
    list_min(values_mm) AS min_mm,
    list_max(values_mm) AS max_mm
FROM measured_sizes
