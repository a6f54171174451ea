SELECT sk_f_lect, segment, offset_m, distance_sur_segment,
    distance_sur_segment / length_m AS fraction
FROM timed_reads LEFT JOIN (SELECT * FROM closest_roads WHERE edition = 'current') USING (lon, lat)
