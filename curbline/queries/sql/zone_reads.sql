-- The reads inside each zone, by rays cast northwards.
WITH boxes AS (
    SELECT zone_id, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
    FROM zone_edges GROUP BY zone_id
), points AS (
    SELECT sk_f_lect, plaque, (longitude::DECIMAL(38, 10) * 1000000000000)::HUGEINT AS x,
        (latitude::DECIMAL(38, 10) * 1000000000000)::HUGEINT AS y
    FROM plate_reads WHERE latitude <> 0
), abreast AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS leftwards
    FROM points
    JOIN boxes ON x BETWEEN west AND east AND y BETWEEN south AND north
    JOIN zone_edges USING (zone_id)
    WHERE x BETWEEN least(x1, x2) AND greatest(x1, x2)
)
SELECT zone_id, sk_f_lect, plaque
FROM abreast
GROUP BY ALL
HAVING bool_or(leftwards = 0 AND y BETWEEN least(y1, y2) AND greatest(y1, y2))
    OR count(*) FILTER (x < greatest(x1, x2) AND sign(leftwards) = sign(x1 - x2)) % 2 = 1
