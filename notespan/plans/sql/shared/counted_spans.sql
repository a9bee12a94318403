-- The matches of all ten categories that count.
SELECT * FROM phrase_matches WHERE passes_gate AND cue IS NULL
UNION ALL BY NAME
SELECT * FROM rads_statements
