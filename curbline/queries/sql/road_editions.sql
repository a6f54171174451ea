-- The current road network, and the one left by merging the next edition into it.
SELECT 'current' AS edition, id_trc AS segment, nom_voie, classe, sens_cir, arrondissement,
    nb_places, vertices
FROM road_segments
UNION ALL
SELECT 'merged', segment, nom_voie, classe, sens_cir, arrondissement, nb_places, vertices
FROM incoming_roads
UNION ALL
SELECT 'merged', id_trc, nom_voie, classe, sens_cir, arrondissement, nb_places, vertices
FROM road_segments
WHERE id_trc NOT IN (SELECT segment FROM incoming_roads)
