WITH pairs AS (
    SELECT s.sk_f_lect, p.sk_f_lect AS patrol_key,
        s.plaque = p.plaque AND s.plaque <> 'NULL' AS same,
        sqrt((s.x - p.x) ^ 2 + (s.y - p.y) ^ 2) AS apart,
        apart <= min(apart) OVER (PARTITION BY s.sk_f_lect) + 0.000001 AS nearest
    FROM located_reads AS s
    JOIN located_reads AS p ON p.micros BETWEEN s.micros - 900000000 AND s.micros + 900000000
    WHERE s.techno = 'Tanary-Creek' AND p.techno = 'Genetec' AND apart <= 8
)
SELECT sk_f_lect, count(patrol_key) AS candidates, min(patrol_key) FILTER (nearest) AS partner_key,
    arg_min(same, patrol_key) FILTER (nearest) AS same_plate, bool_or(same) AS any_same_plate
FROM located_reads LEFT JOIN pairs USING (sk_f_lect)
WHERE techno = 'Tanary-Creek'
GROUP BY sk_f_lect
