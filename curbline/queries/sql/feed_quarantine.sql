SELECT feed, file_path, line_no, horodatage_lecture IS NULL AS bad_time,
    latitude IS NULL AS bad_latitude, longitude IS NULL AS bad_longitude, plaque IS NULL AS no_plate
FROM (
    SELECT 'patrol' AS feed, * FROM checked_patrol_records WHERE source = 'feed'
    UNION ALL BY NAME SELECT 'scan' AS feed, * FROM checked_scan_records
)
WHERE NOT valid
