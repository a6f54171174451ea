SELECT segment, station_no, longitude, latitude
FROM station_points JOIN points_in_degrees USING (x, y)
