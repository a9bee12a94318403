SELECT exam_sid, report_sid, version_no, impression_text, report_text, codes AS diag_codes,
    coalesce(matches['imp size'], []) AS imp_size_matches,
    coalesce(indices['imp size'], []) AS imp_size_indices,
    coalesce(matches['rep size'], []) AS rep_size_matches,
    coalesce(indices['rep size'], []) AS rep_size_indices,
    coalesce(matches['imp term'], []) AS imp_term_matches,
    coalesce(indices['imp term'], []) AS imp_term_indices,
    coalesce(matches['rep term'], []) AS rep_term_matches,
    coalesce(indices['rep term'], []) AS rep_term_indices,
    replace(sides['size'], '#', 'S') AS size_term_flag,
    coalesce(matches['imp rec'], []) AS imp_rec_matches,
    coalesce(indices['imp rec'], []) AS imp_rec_indices,
    coalesce(matches['rep rec'], []) AS rep_rec_matches,
    coalesce(indices['rep rec'], []) AS rep_rec_indices,
    replace(sides['rec'], '#', 'R') AS rec_flag,
    coalesce(matches['imp rec_task'], []) AS imp_rec_task_matches,
    coalesce(indices['imp rec_task'], []) AS imp_rec_task_indices,
    coalesce(matches['rep rec_task'], []) AS rep_rec_task_matches,
    coalesce(indices['rep rec_task'], []) AS rep_rec_task_indices,
    replace(sides['rec_task'], '#', 'RT') AS rec_task_flag,
    coalesce(matches['imp fu'], []) AS imp_fu_matches,
    coalesce(indices['imp fu'], []) AS imp_fu_indices,
    coalesce(matches['rep fu'], []) AS rep_fu_matches,
    coalesce(indices['rep fu'], []) AS rep_fu_indices,
    replace(sides['fu'], '#', 'F') AS fu_flag,
    coalesce(matches['imp fu_time'], []) AS imp_fu_time_matches,
    coalesce(indices['imp fu_time'], []) AS imp_fu_time_indices,
    coalesce(matches['rep fu_time'], []) AS rep_fu_time_matches,
    coalesce(indices['rep fu_time'], []) AS rep_fu_time_indices,
    replace(sides['fu_time'], '#', 'FT') AS fu_time_flag,
    coalesce(matches['imp desc'], []) AS imp_desc_matches,
    coalesce(indices['imp desc'], []) AS imp_desc_indices,
    coalesce(matches['rep desc'], []) AS rep_desc_matches,
    coalesce(indices['rep desc'], []) AS rep_desc_indices,
    replace(sides['desc'], '#', 'D') AS desc_flag,
    coalesce(matches['imp prog'], []) AS imp_prog_matches,
    coalesce(indices['imp prog'], []) AS imp_prog_indices,
    coalesce(matches['rep prog'], []) AS rep_prog_matches,
    coalesce(indices['rep prog'], []) AS rep_prog_indices,
    replace(sides['prog'], '#', 'P') AS prog_flag,
    coalesce(matches['imp loc'], []) AS imp_loc_matches,
    coalesce(indices['imp loc'], []) AS imp_loc_indices,
    coalesce(matches['rep loc'], []) AS rep_loc_matches,
    coalesce(indices['rep loc'], []) AS rep_loc_indices,
    replace(sides['loc'], '#', 'L') AS loc_flag,
    coalesce(matches['imp rad'], []) AS imp_rad_matches,
    coalesce(indices['imp rad'], []) AS imp_rad_indices,
    coalesce(matches['rep rad'], []) AS rep_rad_matches,
    coalesce(indices['rep rad'], []) AS rep_rad_indices,
    worst_lungrad,
    lungrad_compare_flag,
    replace(sides['rad'], '#', 'LR') AS rad_flag
FROM scored_rows
LEFT JOIN (
    SELECT row_id,
        map_from_entries(list((name, texts))) AS matches,
        map_from_entries(list((name, pairs))) AS indices
    FROM (
        SELECT row_id, note_type || ' ' || category AS name,
            list(match_text ORDER BY begin_pos) AS texts,
            list([begin_pos, end_pos] ORDER BY begin_pos) AS pairs
        FROM listed_spans
        GROUP BY row_id, name
    )
    GROUP BY row_id
) USING (row_id)
LEFT JOIN (
    SELECT row_id, map_from_entries(list((category, side))) AS sides
    FROM (
        SELECT row_id, category,
            CASE WHEN max(note_type) = 'imp' THEN 'I#' WHEN min(note_type) = 'rep' THEN 'R#'
                ELSE 'I#_R#' END AS side
        FROM listed_spans
        WHERE category <> 'term'
        GROUP BY row_id, category
    )
    GROUP BY row_id
) USING (row_id)
WHERE is_lung AND (sides IS NOT NULL OR lungrad_compare_flag > 0)
