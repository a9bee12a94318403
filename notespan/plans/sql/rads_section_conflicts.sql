SELECT report_sid, facility_id, radiologist_id, imp.rad_class AS imp_class,
    rep.rad_class AS rep_class, rep_severity > imp_severity AS report_is_worse
FROM current_scores
JOIN rads_classes AS imp ON imp.severity = imp_severity
JOIN rads_classes AS rep ON rep.severity = rep_severity
WHERE imp_severity <> rep_severity
