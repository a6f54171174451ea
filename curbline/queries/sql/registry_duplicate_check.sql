SELECT id_projet, plaque, count(*) AS registrations, min(id_plaque) AS first_id,
    max(id_plaque) AS last_id,
    greatest(count(DISTINCT rta), count(DISTINCT udl), count(DISTINCT plaque_est_valide),
        count(DISTINCT municipalite)) > 1 AS conflicting
FROM plate_registry
GROUP BY id_projet, plaque
HAVING count(*) > 1
