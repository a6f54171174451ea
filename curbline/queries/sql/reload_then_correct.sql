SELECT file_path, line_no, sk_d_vehicule, horodatage_lecture,
    segment IS NOT NULL
        AND sk_d_vehicule = '7e1f0a52-3b6c-4d19-9a40-5c2e8b7d6f01'
        AND horodatage_lecture > TIMESTAMPTZ '2023-01-01 00:00:00-05'
        AND horodatage_lecture < TIMESTAMPTZ '2023-10-18 13:40:00-04' AS corrected,
    if(corrected, new_longitude, f.longitude::DOUBLE) AS longitude,
    if(corrected, new_latitude, f.latitude::DOUBLE) AS latitude
FROM normalize_patrol_feed AS f
LEFT JOIN mirrored_positions
    ON lon = f.longitude::VARCHAR::DOUBLE AND lat = f.latitude::VARCHAR::DOUBLE
