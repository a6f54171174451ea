WITH first_sightings AS (
    SELECT * FROM covered_reads ANTI JOIN plate_registry USING (id_projet, plaque)
    QUALIFY row_number() OVER (
        PARTITION BY id_projet, plaque
        ORDER BY request_id, horodatage_lecture, sk_d_vehicule, sk_f_lect
    ) = 1
)
SELECT request_id, id_projet, no_demande, plaque AS no_plaq,
    (SELECT greatest(max(id_plaque), 0) FROM plate_registry)
        + row_number() OVER (ORDER BY request_id, horodatage_lecture, sk_d_vehicule, sk_f_lect)
        AS champ2
FROM first_sightings
