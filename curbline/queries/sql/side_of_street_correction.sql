SELECT sk_f_lect, segment, new_longitude AS longitude, new_latitude AS latitude
FROM timed_reads JOIN mirrored_positions USING (lon, lat)
WHERE sk_d_vehicule = '7e1f0a52-3b6c-4d19-9a40-5c2e8b7d6f01'
    AND horodatage_lecture > TIMESTAMPTZ '2023-01-01 00:00:00-05'
    AND horodatage_lecture < TIMESTAMPTZ '2023-10-18 13:40:00-04'
