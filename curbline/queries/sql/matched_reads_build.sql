SELECT sk_f_lect, sk_d_vehicule, horodatage_lecture AS horodatage, latitude, longitude, plaque,
    ind_infraction, province_plaque, segment, distance_sur_segment, tour, id_tour, horodatage_tour,
    direction
FROM lap_reads JOIN lap_summaries USING (scope, sk_d_vehicule, segment, tour)
WHERE scope = 'period'
