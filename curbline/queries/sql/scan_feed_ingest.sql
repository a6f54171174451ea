WITH loaded AS (
    SELECT *, lag(date_lecture) OVER (ORDER BY file_path, line_no) AS date_before
    FROM checked_scan_records
    WHERE valid
)
SELECT file_path, line_no, last_key + row_number() OVER batch AS sk_f_lect,
    loaded.* EXCLUDE (file_path, line_no, valid, date_before),
    (count(*) FILTER (date_lecture IS DISTINCT FROM date_before) OVER batch)::INTEGER
        AS no_jour_lecture
FROM loaded CROSS JOIN stored_marks
WINDOW batch AS (ORDER BY file_path, line_no)
