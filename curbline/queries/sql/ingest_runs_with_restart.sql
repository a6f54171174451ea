WITH offered AS (
    SELECT file_path, line_no, horodatage_lecture, delivered_on
    FROM normalize_patrol_feed JOIN patrol_feed USING (file_path, line_no)
), after_first AS (
    SELECT *, 1 AS loaded_in_run FROM offered WHERE delivered_on < DATE '2023-12-01'
), after_second AS (
    SELECT * FROM after_first
    UNION ALL
    SELECT *, 2 FROM offered
    WHERE delivered_on < DATE '2024-02-01'
        AND horodatage_lecture > ALL (SELECT horodatage_lecture FROM after_first)
), after_third AS (
    SELECT * FROM after_second
    UNION ALL
    SELECT *, 3 FROM offered
    WHERE horodatage_lecture > ALL (SELECT horodatage_lecture FROM after_second)
), stored AS (
    SELECT file_path, line_no, loaded_in_run,
        row_number() OVER (ORDER BY loaded_in_run, file_path, line_no) AS sk_f_lect
    FROM after_third
)
SELECT file_path, line_no, horodatage_lecture, loaded_in_run, sk_f_lect
FROM offered LEFT JOIN stored USING (file_path, line_no)
