-- The drop folder's valid records after the mark, whatever file they are in.
SELECT file_path, line_no AS record_no, sk_d_vehicule, horodatage_lecture, date_lecture,
    heure_lecture, latitude, longitude, plaque, ind_infraction, province_plaque
FROM checked_patrol_records CROSS JOIN stored_marks
WHERE source = 'folder' AND valid AND horodatage_lecture > mark
