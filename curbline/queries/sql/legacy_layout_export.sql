SELECT sk_f_lect, sk_d_vehicule, no_techno AS no_de_techno, date_lecture AS date_de_passage,
    timezone('America/Montreal', horodatage_lecture) AS instant_de_lecture,
    'POINT (' || rtrim(rtrim(longitude::VARCHAR, '0'), '.') || ' '
        || rtrim(rtrim(latitude::VARCHAR, '0'), '.') || ')' AS point_geo_text,
    plaque[:15] AS no_de_plaque, ind_infraction, province_plaque[:10] AS etat_plaque_lue
FROM plate_reads
