-- Where the categories other than size and Lung-RADS match in each phrase. There is no look-behind,
-- so "solid" is matched anywhere and dropped after a hyphen.
SELECT row_id, note_type, phrase_no, category,
    length(array_to_string(pieces[:i - 1], ''))::INTEGER AS pos, length(pieces[i])::INTEGER AS width
FROM (
    SELECT *, unnest(range(2, len(pieces), 2)) AS i
    FROM (
        SELECT row_id, note_type, phrase_no, category, string_split(marked, chr(1)) AS pieces
        FROM (
            SELECT *, chr(1) || '\0' || chr(1) AS marks,
                regexp_replace(folded_phrase, '${term}', marks, 'gi') AS term,
                regexp_replace(folded_phrase, '${rec}', marks, 'gi') AS rec,
                regexp_replace(folded_phrase, '${rec_task}', marks, 'gi') AS rec_task,
                regexp_replace(folded_phrase, '${fu}', marks, 'gi') AS fu,
                regexp_replace(folded_phrase, '${fu_time}', marks, 'gi') AS fu_time,
                regexp_replace(folded_phrase, replace('${desc}', '(?<!-solid)', ''), marks, 'gi')
                    AS "desc",
                regexp_replace(folded_phrase, '${prog}', marks, 'gi') AS prog,
                regexp_replace(folded_phrase, '${loc}', marks, 'gi') AS loc
            FROM note_phrases
        ) UNPIVOT (marked FOR category IN (term, rec, rec_task, fu, fu_time, "desc", prog, loc))
    )
)
WHERE NOT (lower(pieces[i]) = 'solid' AND ends_with(pieces[i - 1], '-'))
