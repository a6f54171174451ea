SELECT request_id, id_projet || '_' || no_demande || '_plaques' AS file_stem,
    id_plaque AS champ2, plaque AS no_plaq
FROM study_requests JOIN plate_registry USING (id_projet)
WHERE (request_id, plaque) IN (SELECT (request_id, plaque) FROM covered_reads)
    OR request_id NOT IN (SELECT request_id FROM covered_reads)
