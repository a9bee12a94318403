-- The current row of each report, if it concerns the lungs.
SELECT * FROM report_rows
QUALIFY is_lung AND row_number() OVER (
    PARTITION BY report_sid ORDER BY version_no DESC, exam_sid DESC NULLS LAST) = 1
