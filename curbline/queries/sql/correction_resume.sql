SELECT r.sk_f_lect,
    CASE WHEN c.sk_f_lect IS NOT NULL THEN if(horodatage_lecture < shared_bound, 1, 2) END
        AS corrected_in,
    coalesce(c.longitude, lon) AS longitude, coalesce(c.latitude, lat) AS latitude
FROM (SELECT *, TIMESTAMPTZ '2023-10-15 20:00:52-04' AS shared_bound FROM timed_reads) AS r
LEFT JOIN side_of_street_correction AS c
    ON c.sk_f_lect = r.sk_f_lect AND horodatage_lecture <> shared_bound
