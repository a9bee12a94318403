SELECT report_sid, exam_sid, version_no, codes AS diag_codes,
    len([code FOR code IN coalesce(s.diag_codes, []) IF list_contains(variants, code)])::INTEGER
        AS changed_count
FROM standard_codes AS s
