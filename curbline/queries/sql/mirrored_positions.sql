-- Where each position within 10 m of a road ends up when it is mirrored across that road.
SELECT lon, lat, segment, round(longitude, 10) AS new_longitude, round(latitude, 10) AS new_latitude
FROM closest_roads AS c
JOIN points_in_degrees AS p ON p.x = 2 * foot_x - c.x AND p.y = 2 * foot_y - c.y
WHERE edition = 'current' AND offset_m <= 10
