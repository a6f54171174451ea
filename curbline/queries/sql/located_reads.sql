SELECT * FROM timed_reads JOIN plane_points USING (lon, lat)
