SELECT segment, station_no::INTEGER AS station_no,
    ax + dx * (25 * station_no - start_m) / edge_m AS x,
    ay + dy * (25 * station_no - start_m) / edge_m AS y
FROM (
    SELECT *, unnest(range(floor(length_m / 25)::BIGINT + 1)) AS station_no
    FROM plane_edges
    WHERE edition = 'current'
)
WHERE start_m <= 25 * station_no
QUALIFY place = max(place) OVER (PARTITION BY segment, station_no)
