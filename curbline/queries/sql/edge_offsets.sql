-- Each position's closest point on every edge within 50 m.
WITH candidates AS (
    SELECT *, least(greatest(((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy), 0), 1) AS share
    FROM plane_points JOIN plane_edges
        ON x BETWEEN least(ax, ax + dx) - 51 AND greatest(ax, ax + dx) + 51
        AND y BETWEEN least(ay, ay + dy) - 51 AND greatest(ay, ay + dy) + 51
)
SELECT edition, lon, lat, x, y, segment, place, length_m,
    ax + share * dx AS foot_x, ay + share * dy AS foot_y,
    sqrt((x - foot_x) ^ 2 + (y - foot_y) ^ 2) AS offset_m,
    start_m + share * edge_m AS distance_sur_segment,
    (dx * (y - ay) - dy * (x - ax)) / edge_m AS leftwards
FROM candidates
WHERE offset_m <= 50
