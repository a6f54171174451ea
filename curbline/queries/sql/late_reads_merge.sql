WITH missing AS (
    SELECT * FROM normalize_patrol_feed
    ANTI JOIN plate_reads USING (techno, sk_d_vehicule, horodatage_lecture, plaque)
    QUALIFY row_number() OVER (
        PARTITION BY sk_d_vehicule, horodatage_lecture, plaque ORDER BY file_path, line_no
    ) = 1
)
SELECT sk_d_vehicule, horodatage_lecture, plaque, file_path, line_no, latitude, longitude,
    coalesce(horodatage_lecture <= latest, false) AS late,
    last_key + row_number() OVER (ORDER BY file_path, line_no) AS sk_f_lect
FROM missing CROSS JOIN stored_marks
