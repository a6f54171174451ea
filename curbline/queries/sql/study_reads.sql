SELECT request_id, id_projet AS id_collecte, sk_f_lect AS id_point, sk_d_vehicule AS uuid,
    horodatage_lecture AS time, latitude AS lat, longitude AS lng, plaque,
    ind_infraction AS is_infraction,
    row_number() OVER (
        PARTITION BY request_id ORDER BY horodatage_lecture, sk_d_vehicule, sk_f_lect
    ) AS read_no
FROM covered_reads
