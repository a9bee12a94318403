-- Every row with its variant Lung-RADS codes rewritten.
SELECT *,
    ['LUNGRADS 2: BENIGN NODULE APPEARANCE OR BEHAVIOR',
     'LUNGRADS 3: PROBABLY BENIGN NODULE',
     'LUNGRADS 4A: SUSPICIOUS NODULE',
     'LUNGRADS 4B: SUSPICIOUS NODULE',
     'LUNGRADS 4X: SUSPICIOUS NODULE WITH ADDITIONAL FEATURES'] AS variants,
    [if(list_contains(variants, code), replace(code, ' NODULE', ''), code)
        FOR code IN coalesce(diag_codes, [])] AS codes
FROM report_rows
