SELECT report_sid, exam_sid, version_no, imp_hit, rep_hit FROM report_rows WHERE is_lung
