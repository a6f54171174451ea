SELECT id_projet, rta, arrondissement, count(DISTINCT plaque) AS plates,
    count(DISTINCT (plaque, date_lecture)) AS plate_days
FROM covered_reads
JOIN earliest_registrations USING (id_projet, plaque)
JOIN (SELECT sk_f_lect, segment FROM road_reads) USING (sk_f_lect)
JOIN road_segments ON id_trc = segment
WHERE plaque_est_valide AND rta IS NOT NULL AND arrondissement IS NOT NULL
GROUP BY ALL
