-- The size matches that state a length, with their values in millimetres.
SELECT row_id, s.report_sid, s.exam_sid, s.version_no, note_type, phrase_no, begin_pos, match_text,
    flatten([
        [(number || if(ends_with(part, 'cm'), 'e1', ''))::DOUBLE
            FOR number IN regexp_extract_all(part, '[0-9]+(\.[0-9]+)?')]
        FOR part IN regexp_extract_all(lower(match_text), '(?s).*?[mc]m')]) AS values_mm
FROM counted_spans AS s JOIN note_texts USING (row_id, note_type)
WHERE category = 'size' AND regexp_matches(match_text, '(?is)[0-9].*[mc]m$')
    AND NOT regexp_matches(substr(text, end_pos + 1, 1), '[A-Za-z0-9²³]')
