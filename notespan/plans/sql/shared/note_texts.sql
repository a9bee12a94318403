-- Both texts of every row. DuckDB's character classes know only ASCII, so `folded` replaces other
-- spaces, digits and letters one for one, and U+0001, which marks matches below.
SELECT *,
    regexp_replace(regexp_replace(regexp_replace(translate(text, chr(1) || 'ſ', '~s'),
        '[^ \PZ]|[\x0b\x1c-\x1f\x85]', chr(9), 'g'),
        '[^0-9\P{Nd}]', '9', 'g'),
        '[^\x00-\x7f\PL]|[^0-9\PN]', '_', 'g') AS folded
FROM (
    SELECT row_id, report_sid, exam_sid, version_no,
        unnest(['imp', 'rep']) AS note_type, unnest([impression_text, report_text]) AS text
    FROM report_rows
)
WHERE text <> ''
