-- Every Lung-RADS statement that is not noise, with its severity. There is no look-around, so a
-- word is blanked out where its neighbours disqualify it.
SELECT *,
    CASE
        WHEN regexp_matches(score, '(?i)\b(0|incomplete)\b') THEN 1
        WHEN regexp_matches(score, '(?i)\b(1|negative)\b') THEN 2
        WHEN regexp_matches(regexp_replace(score, 'probably\sbenign', 'x', 'gi'),
            '(?i)\b(2|benign)\b') THEN 3
        WHEN regexp_matches(score, '(?i)\b(3|probably\s*benign)\b') THEN 4
        WHEN regexp_matches(score, '\b(S|(?i:significant incidental finding))\b') THEN 0
        WHEN regexp_matches(
            regexp_replace(score,
                'very\ssuspicious|suspicious\W+with additional features\b', 'x', 'gi'),
            '\b(4A|(?i:suspicious))\b') THEN 5
        WHEN regexp_matches(score, '\b(4B|(?i:very\s*suspicious))\b') THEN 6
        WHEN regexp_matches(score, '\b4X\b|(?i:suspicious with additional features)') THEN 7
        ELSE -1
    END AS severity
FROM (
    SELECT row_id, report_sid, exam_sid, version_no, note_type, 'rad' AS category,
        length(array_to_string(pieces[:i - 1], ''))::INTEGER AS begin_pos,
        begin_pos + length(pieces[i])::INTEGER AS end_pos,
        substr(text, begin_pos + 1, length(pieces[i])) AS match_text,
        regexp_replace(regexp_replace(match_text, '${punctuation}', '', 'g'),
            '[^\x00-\x7f\PL]|[^0-9\PN]', '_', 'g') AS score
    FROM (
        SELECT *, unnest(range(2, len(pieces), 2)) AS i
        FROM (
            SELECT *, string_split(
                regexp_replace(folded, '${rad}', chr(1) || '\0' || chr(1), 'gi'), chr(1)) AS pieces
            FROM note_texts
        )
    )
)
WHERE NOT regexp_matches(match_text, 'N/A|None|(?i:not[\s\pZ]*applicable)|[^\[]20\d\d')
