SELECT report_sid, exam_sid, version_no, note_type, phrase_no, match_text, begin_pos, end_pos,
    prev_token, cue IS NOT NULL AS negated
FROM phrase_matches
WHERE category = 'term'
