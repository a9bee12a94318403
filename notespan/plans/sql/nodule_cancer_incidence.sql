SELECT * EXCLUDE (free_before),
    sum(cancers / at_risk * free_before) OVER (PARTITION BY size_band ORDER BY follow_days)
        AS cancer_incidence
FROM (
    SELECT *, product(1 - (cancers + deaths) / at_risk) OVER days AS event_free,
        coalesce(product(1 - (cancers + deaths) / at_risk)
            OVER (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS free_before
    FROM nodule_followup_days
    WINDOW days AS (PARTITION BY size_band ORDER BY follow_days)
)
