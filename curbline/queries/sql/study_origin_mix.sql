WITH mix AS (
    SELECT request_id,
        CASE
            WHEN id_plaque IS NULL THEN 'unregistered'
            WHEN plaque_est_valide IS NULL THEN 'pending'
            ELSE if(plaque_est_valide, 'valid', 'invalid')
        END AS status,
        if(plaque_est_valide, coalesce(municipalite, ''), '') AS municipalite,
        count(DISTINCT plaque) AS plates, count(*) AS read_count
    FROM covered_reads LEFT JOIN earliest_registrations USING (id_projet, plaque)
    WHERE plaque <> 'NULL'
    GROUP BY 1, 2, 3
)
SELECT *, plates / sum(plates) OVER (PARTITION BY request_id) AS share FROM mix
