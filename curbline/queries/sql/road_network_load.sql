SELECT segment, file_id, nom_voie, arrondissement, classe, sens_cir, nb_places,
    len(vertices)::INTEGER AS vertex_count, vertices[1].x AS start_x, vertices[1].y AS start_y,
    vertices[-1].x AS end_x, vertices[-1].y AS end_y
FROM incoming_roads
