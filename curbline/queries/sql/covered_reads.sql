SELECT *
FROM plate_reads JOIN (
    SELECT DISTINCT request_id, id_projet, no_demande, date_lecture
    FROM (SELECT *, unnest(dates_collecte) AS entry FROM study_requests)
    JOIN (SELECT DISTINCT date_lecture FROM plate_reads)
        ON date_lecture BETWEEN entry.date_from AND entry.date_to
) USING (date_lecture)
