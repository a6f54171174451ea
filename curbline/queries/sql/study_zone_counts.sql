SELECT zone_id, count(edges) > 0 AS sound,
    CASE WHEN sound THEN count(sk_f_lect) END AS read_count,
    CASE WHEN sound THEN count(DISTINCT nullif(plaque, 'NULL')) END AS plates,
    CASE WHEN sound THEN count(in_study) END AS study_read_count
FROM study_zones
LEFT JOIN (SELECT zone_id, count(*) AS edges FROM zone_edges GROUP BY zone_id) USING (zone_id)
LEFT JOIN zone_reads USING (zone_id)
LEFT JOIN (SELECT DISTINCT id_projet, sk_f_lect, true AS in_study FROM covered_reads)
    USING (id_projet, sk_f_lect)
GROUP BY zone_id
