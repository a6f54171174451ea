WITH entries AS (
    SELECT request_id, generate_subscripts(dates_collecte, 1)::INTEGER AS range_no,
        unnest(dates_collecte) AS entry
    FROM study_requests
), ranges AS (
    SELECT request_id, range_no, entry.date_from, entry.date_to FROM entries
), rated AS (
    SELECT *, CASE
        WHEN date_from IS NULL OR date_to IS NULL THEN 'incomplete'
        WHEN date_from > date_to THEN 'backwards'
        WHEN EXISTS (
            SELECT 1 FROM ranges AS o
            WHERE o.request_id = r.request_id AND o.range_no <> r.range_no
                AND o.date_from <= o.date_to
                AND greatest(o.date_from, r.date_from) <= least(o.date_to, r.date_to)
        ) THEN 'overlapping'
        ELSE 'ok' END AS status
    FROM ranges AS r
)
SELECT request_id, range_no, status,
    if(status IN ('ok', 'overlapping'), date_to - date_from + 1, 0) AS day_count,
    count(DISTINCT date_lecture) AS days_with_reads, count(date_lecture) AS read_count
FROM rated LEFT JOIN plate_reads ON date_lecture BETWEEN date_from AND date_to
GROUP BY ALL
