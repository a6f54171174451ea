WITH dated AS (
    SELECT *, timezone('America/Montreal', horodatage_tour)::DATE AS day FROM patrol_laps
), spaced AS (
    SELECT *, nullif(day - lag(day) OVER (PARTITION BY segment ORDER BY day), 0) AS gap FROM dated
)
SELECT id_trc AS segment, arrondissement, length_m, count(tour) AS laps,
    count(DISTINCT sk_d_vehicule) AS vehicles, count(DISTINCT day) AS days_visited,
    max(horodatage_tour) AS last_visit, max(gap)::INTEGER AS longest_gap_days
FROM road_segments
LEFT JOIN usable_roads AS u ON u.segment = id_trc
LEFT JOIN spaced AS s ON s.segment = id_trc
GROUP BY 1, 2, 3
