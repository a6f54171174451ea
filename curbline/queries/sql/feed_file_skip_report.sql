SELECT file_path, count(*) AS record_count, max(own_instant) FILTER (line_no = 1) AS first_time,
    coalesce(first_time < mark, false) AS skipped,
    count(*) FILTER (valid AND horodatage_lecture > mark) AS newer_records
FROM checked_patrol_records CROSS JOIN stored_marks
WHERE source = 'folder'
GROUP BY file_path, mark
