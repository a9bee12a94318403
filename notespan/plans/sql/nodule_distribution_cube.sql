SELECT coalesce(n.lobe, 'all') AS lobe, coalesce(n.texture, 'all') AS texture,
    coalesce(n.size_band, 'all') AS size_band,
    count(*) AS report_count,
    count(DISTINCT patient_sid) AS patient_count,
    count(*) FILTER (spiculated) AS spiculated_count,
    avg(size_mm) AS mean_size_mm
FROM largest_nodules AS n
GROUP BY CUBE (n.lobe, n.texture, n.size_band)
HAVING report_count > 0
