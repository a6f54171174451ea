WITH all_reads AS (
    SELECT sk_f_lect, date_lecture, plaque, false AS fresh FROM plate_reads
    UNION ALL SELECT sk_f_lect, date_lecture, plaque, true FROM incremental_ingest
), seen AS (
    SELECT DISTINCT request_id, id_projet, all_reads.*,
        request_id = min(request_id) OVER (PARTITION BY id_projet, plaque)
            AND (id_projet, plaque) NOT IN (SELECT (id_projet, plaque) FROM plate_registry)
            AS is_new
    FROM (SELECT *, unnest(dates_collecte) AS entry FROM study_requests)
    JOIN all_reads ON date_lecture BETWEEN entry.date_from AND entry.date_to
)
SELECT request_id, id_projet, count(sk_f_lect) AS covered_reads,
    count(*) FILTER (fresh) AS fresh_reads, count(DISTINCT plaque) AS plates,
    count(DISTINCT plaque) FILTER (is_new) AS new_plates
FROM study_requests LEFT JOIN seen USING (request_id, id_projet)
GROUP BY ALL
