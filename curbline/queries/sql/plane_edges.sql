-- The edges of the usable roads of both editions, in metres.
WITH corners AS (
    SELECT edition, segment, place, x, y
    FROM (
        SELECT edition, segment, unnest(vertices) AS v, generate_subscripts(vertices, 1) AS place
        FROM road_editions
    ) LEFT JOIN plane_points ON lon = v.x AND lat = v.y
    QUALIFY bool_and(x IS NOT NULL) OVER (PARTITION BY edition, segment)
), steps AS (
    SELECT edition, segment, place, x AS ax, y AS ay,
        lead(x) OVER road - x AS dx, lead(y) OVER road - y AS dy
    FROM corners
    WINDOW road AS (PARTITION BY edition, segment ORDER BY place)
), sized AS (
    SELECT *, sqrt(dx * dx + dy * dy) AS edge_m FROM steps WHERE dx <> 0 OR dy <> 0
)
SELECT *, sum(edge_m) OVER (PARTITION BY edition, segment ORDER BY place) - edge_m AS start_m,
    sum(edge_m) OVER (PARTITION BY edition, segment) AS length_m
FROM sized
