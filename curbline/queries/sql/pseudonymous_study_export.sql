SELECT DISTINCT id_projet, sk_f_lect, horodatage_lecture, latitude, longitude, ind_infraction,
    id_plaque, rta
FROM covered_reads LEFT JOIN earliest_registrations USING (id_projet, plaque)
