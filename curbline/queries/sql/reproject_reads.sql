SELECT sk_f_lect, x AS easting, y AS northing, p.lon AS longitude_back, p.lat AS latitude_back
FROM timed_reads AS r LEFT JOIN plane_points AS p ON p.lon = r.lon AND p.lat = r.lat
