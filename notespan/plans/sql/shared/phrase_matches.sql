-- Every match within a phrase, with the word before it, its negation, and its gate.
SELECT row_id, report_sid, exam_sid, version_no, note_type, phrase_no, category,
    substr(phrase_text, pos + 1, width) AS match_text,
    phrase_begin + pos AS begin_pos,
    phrase_begin + pos + width AS end_pos,
    regexp_extract(left(folded_phrase, pos), '(\S*)(\s*)$', ['word', 'gap']) AS tail,
    regexp_replace(
        nullif(right(left(phrase_text, pos - length(tail['gap'])), length(tail['word'])), ''),
        '${punctuation}', '', 'g') AS prev_token,
    nullif(regexp_extract(lower(prev_token),
        '(?:^|[^\pL\pN])(no|not|without|denies)(?:$|[^\pL\pN])', 1), '') AS cue,
    category <> 'term'
        OR bool_or(category = 'size') OVER (PARTITION BY row_id, note_type, phrase_no)
        AS passes_gate
FROM (FROM word_hits UNION ALL FROM size_hits)
JOIN note_phrases USING (row_id, note_type, phrase_no)
