SELECT id_projet, plaque, min(horodatage_lecture) AS first_seen
FROM (SELECT id_projet, unnest(dates_collecte) AS entry FROM study_requests)
JOIN normalize_patrol_feed ON date_lecture BETWEEN entry.date_from AND entry.date_to
ANTI JOIN plate_registry USING (id_projet, plaque)
GROUP BY ALL
