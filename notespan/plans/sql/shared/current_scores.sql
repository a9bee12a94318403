-- The current lung reports with their Lung-RADS result.
SELECT * FROM scored_rows WHERE row_id IN (SELECT row_id FROM current_rows)
