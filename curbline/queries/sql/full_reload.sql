WITH loaded AS (
    SELECT *, lag(date_lecture) OVER (PARTITION BY techno ORDER BY file_path, line_no)
        AS date_before
    FROM (
        SELECT * FROM normalize_patrol_feed
        UNION ALL BY NAME SELECT * FROM checked_scan_records WHERE valid
    )
)
SELECT last_key + row_number() OVER (ORDER BY no_techno, file_path, line_no) AS sk_f_lect,
    techno, sk_d_vehicule, horodatage_lecture, date_lecture,
    (count(*) FILTER (date_lecture IS DISTINCT FROM date_before)
        OVER (PARTITION BY techno ORDER BY file_path, line_no))::INTEGER AS no_jour_lecture,
    latitude, longitude, plaque, ind_infraction, cote_lecture
FROM loaded CROSS JOIN stored_marks
