WITH flanked AS (
    SELECT sk_f_lect, micros, lag(anchor IGNORE NULLS) OVER trace AS a,
        lead(anchor IGNORE NULLS) OVER trace AS b
    FROM (
        SELECT *, CASE WHEN lat BETWEEN 44 AND 47 AND lon BETWEEN -75 AND -72
            THEN {'key': sk_f_lect, 'micros': micros, 'lon': lon, 'lat': lat} END AS anchor
        FROM timed_reads
    )
    WHERE sk_d_vehicule NOT IN ('0', '1')
    WINDOW trace AS (PARTITION BY sk_d_vehicule ORDER BY micros, sk_f_lect)
), bridged AS (
    SELECT *, if(a.micros = b.micros, 0, (micros - a.micros) / (b.micros - a.micros)) AS share
    FROM flanked
    WHERE b.micros - a.micros <= 120000000
)
SELECT sk_f_lect, a.key AS previous_key, b.key AS next_key,
    a.lon + share * (b.lon - a.lon) AS longitude, a.lat + share * (b.lat - a.lat) AS latitude
FROM plate_reads AS r LEFT JOIN bridged USING (sk_f_lect)
WHERE r.latitude = 0
