SELECT report_sid, exam_sid, version_no, note_type, phrase_no, phrase_begin AS begin_pos,
    phrase_begin + length(phrase_text)::INTEGER AS end_pos, phrase_text
FROM note_phrases
