SELECT segment, classe, sens_cir, length_m, vertices[1] AS first_vertex, vertices[-1] AS last_vertex
FROM road_segments JOIN (
    SELECT segment, max(length_m) AS length_m FROM plane_edges WHERE edition = 'current' GROUP BY 1
) ON segment = id_trc
