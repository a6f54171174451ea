SELECT m.segment,
    CASE
        WHEN c.id_trc IS NULL THEN 'inserted'
        WHEN m.segment NOT IN (SELECT segment FROM incoming_roads) THEN 'kept'
        WHEN (m.nom_voie, m.classe, m.sens_cir, m.arrondissement, m.nb_places, m.vertices)
            IS NOT DISTINCT FROM
            (c.nom_voie, c.classe, c.sens_cir, c.arrondissement, c.nb_places, c.vertices)
            THEN 'unchanged'
        ELSE 'updated'
    END AS outcome,
    m.nom_voie, m.nb_places, len(m.vertices)::INTEGER AS vertex_count
FROM road_editions AS m LEFT JOIN road_segments AS c ON c.id_trc = m.segment
WHERE m.edition = 'merged'
