SELECT zone_id, id_projet, sk_f_lect, segment, distance_sur_segment, side
FROM zone_reads
JOIN study_zones USING (zone_id)
JOIN road_reads USING (sk_f_lect)
SEMI JOIN covered_reads USING (id_projet, sk_f_lect)
