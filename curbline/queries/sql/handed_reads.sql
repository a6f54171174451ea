SELECT sk_d_vehicule, sk_f_lect, horodatage_lecture, date_lecture, side * direction AS hand
FROM lap_reads
JOIN lap_summaries USING (scope, sk_d_vehicule, segment, tour)
JOIN road_segments ON id_trc = segment
WHERE scope = 'all' AND sens_cir = 0 AND hand <> 0
