WITH loaded AS (
    SELECT *, lag(date_lecture) OVER (ORDER BY file_path, record_no) AS date_before
    FROM new_folder_reads
    WHERE file_path IN (SELECT file_path FROM feed_file_skip_report WHERE NOT skipped)
)
SELECT file_path, record_no, last_key + row_number() OVER batch AS sk_f_lect,
    loaded.* EXCLUDE (file_path, record_no, date_before), 0 AS no_techno, 'Genetec' AS techno,
    (count(*) FILTER (date_lecture IS DISTINCT FROM date_before) OVER batch)::INTEGER
        AS no_jour_lecture
FROM loaded CROSS JOIN stored_marks
WINDOW batch AS (ORDER BY file_path, record_no)
