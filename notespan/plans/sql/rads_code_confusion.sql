SELECT *, report_count / sum(report_count) OVER (PARTITION BY text_class) AS share
FROM (
    SELECT coalesce(rad_class, 'NONE') AS text_class,
        coalesce([name FOR name IN ['4X', '4B', '4A', '3', '2', '1', '0', 'S']
            IF regexp_matches(all_codes, '(?im)^LUNGRADS ' || name || '\b')][1], 'NONE')
            AS coded_class,
        count(*) AS report_count
    FROM current_scores
    GROUP BY text_class, coded_class
)
