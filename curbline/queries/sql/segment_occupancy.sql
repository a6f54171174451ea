SELECT segment, isodow(began) >= 6 AS weekend, hour(began)::INTEGER AS local_hour, count(*) AS laps,
    avg(occupancy) AS mean_occupancy, max(occupancy) AS peak_occupancy
FROM lap_occupancies
GROUP BY ALL
