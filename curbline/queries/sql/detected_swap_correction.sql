SELECT sk_f_lect, sk_d_vehicule, new_longitude AS longitude, new_latitude AS latitude
FROM timed_reads
JOIN swap_period_estimate USING (sk_d_vehicule)
JOIN mirrored_positions USING (lon, lat)
WHERE horodatage_lecture BETWEEN start_time AND end_time
