WITH flanked AS (
    SELECT sk_f_lect, sk_d_vehicule,
        lag(here) OVER trace AS a, here AS b, lead(here) OVER trace AS c
    FROM (SELECT *, {'x': x, 'y': y, 'micros': micros} AS here FROM located_reads)
    WHERE sk_d_vehicule NOT IN ('0', '1')
    WINDOW trace AS (PARTITION BY sk_d_vehicule ORDER BY micros, sk_f_lect)
)
SELECT sk_f_lect, sk_d_vehicule, sqrt((b.x - a.x) ^ 2 + (b.y - a.y) ^ 2) AS from_previous_m,
    sqrt((c.x - b.x) ^ 2 + (c.y - b.y) ^ 2) AS to_next_m
FROM flanked
WHERE from_previous_m > 100 + 40 * (b.micros - a.micros) / 1e6
    AND to_next_m > 100 + 40 * (c.micros - b.micros) / 1e6
    AND sqrt((c.x - a.x) ^ 2 + (c.y - a.y) ^ 2) <= 100 + 40 * (c.micros - a.micros) / 1e6
