-- The second vendor's records; invalid values are null.
SELECT file_path, line_no, '1' AS sk_d_vehicule, as_local AS horodatage_lecture,
    written::DATE AS date_lecture, hour(written)::INTEGER AS heure_lecture,
    lat.degrees AS latitude, lon.degrees AS longitude, nullif(plate, '') AS plaque,
    CASE scan_side WHEN 'R' THEN 1 WHEN 'L' THEN -1 ELSE 0 END AS cote_lecture,
    1 AS no_techno, 'Tanary-Creek' AS techno,
    written IS NOT NULL AND lat.text IS NOT NULL AND lon.text IS NOT NULL AND plaque IS NOT NULL
        AS valid
FROM scan_feed AS r
LEFT JOIN valid_times AS t ON t.text = time_seen
LEFT JOIN valid_coordinates AS lat ON lat.text = r.latitude
LEFT JOIN valid_coordinates AS lon ON lon.text = r.longitude
