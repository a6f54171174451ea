WITH usual AS (
    SELECT plaque, segment AS usual_segment, count(DISTINCT date_lecture) AS usual_days
    FROM road_reads
    WHERE plaque <> 'NULL'
    GROUP BY plaque, segment
    QUALIFY row_number() OVER (PARTITION BY plaque ORDER BY usual_days DESC, segment) = 1
)
SELECT plaque, min(date_lecture) AS first_date, max(date_lecture) AS last_date,
    count(DISTINCT date_lecture) AS days_seen,
    count(DISTINCT date_lecture) FILTER (heure_lecture NOT BETWEEN 6 AND 21) AS night_days,
    count(DISTINCT segment) AS segments, usual_segment, usual_days
FROM road_reads JOIN usual USING (plaque)
GROUP BY ALL
