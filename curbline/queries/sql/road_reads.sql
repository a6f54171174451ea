-- The reads within 10 m of a current road.
SELECT *
FROM timed_reads JOIN closest_roads USING (lon, lat)
WHERE edition = 'current' AND offset_m <= 10
