-- The Lung-RADS categories by severity.
SELECT severity, rad_class,
    coalesce('LUNGRADS ' || rad_class || ': ' || meaning, 'OTHER') AS rad_label
FROM (VALUES
    (-1, 'OTHER', NULL),
    (0, 'S', 'SIGNIFICANT INCIDENTAL FINDING'),
    (1, '0', 'INCOMPLETE'),
    (2, '1', 'NEGATIVE'),
    (3, '2', 'BENIGN APPEARANCE OR BEHAVIOR'),
    (4, '3', 'PROBABLY BENIGN'),
    (5, '4A', 'SUSPICIOUS'),
    (6, '4B', 'SUSPICIOUS'),
    (7, '4X', 'SUSPICIOUS WITH ADDITIONAL FEATURES')
) AS listed(severity, rad_class, meaning)
