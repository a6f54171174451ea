-- The first vendor's records from its feed and its drop folder; invalid values are null.
SELECT source, file_path, line_no, coalesce(nullif(patroller_id, ''), '0') AS sk_d_vehicule,
    utc.as_utc AS horodatage_lecture,
    timezone('America/Montreal', utc.as_utc) AS wall_clock,
    wall_clock::DATE AS date_lecture, hour(wall_clock)::INTEGER AS heure_lecture,
    lat.degrees AS latitude, lon.degrees AS longitude,
    coalesce(nullif(license_plate, '')[:15], 'NULL') AS plaque,
    (infraction IS NOT DISTINCT FROM 'O')::INTEGER AS ind_infraction,
    nullif(license_plate_state, '') AS province_plaque, 0 AS no_techno, 'Genetec' AS techno,
    own.written AS own_clock, own.as_local AS own_instant,
    utc.text IS NOT NULL AND lat.text IS NOT NULL AND lon.text IS NOT NULL AS valid
FROM (
    SELECT 'feed' AS source, * EXCLUDE (delivered_on) FROM patrol_feed
    UNION ALL SELECT 'folder', * FROM feed_folder_scan
) AS r
LEFT JOIN valid_times AS utc ON utc.text = timestamp_utc
LEFT JOIN valid_times AS own ON own.text = timestamp_local
LEFT JOIN valid_coordinates AS lat ON lat.text = r.latitude
LEFT JOIN valid_coordinates AS lon ON lon.text = r.longitude
