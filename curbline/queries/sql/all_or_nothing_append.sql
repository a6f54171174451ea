SELECT file_path, count(*) AS record_count, count(*) FILTER (NOT valid) AS invalid_records,
    bool_and(valid) AS accepted,
    if(accepted, count(*) FILTER (horodatage_lecture > TIMESTAMPTZ '2021-01-01 00:00:00-05'), 0)
        AS stored_reads
FROM checked_patrol_records
WHERE source = 'feed'
GROUP BY file_path
