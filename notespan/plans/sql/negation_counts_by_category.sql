SELECT category, note_type, coalesce(cue, 'none') AS cue, count(*) AS match_count
FROM phrase_matches
WHERE passes_gate
GROUP BY ALL
