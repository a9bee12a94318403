SELECT report_sid, exam_sid, version_no, note_type, category, match_text, begin_pos, end_pos
FROM counted_spans
WHERE category = 'desc'
