WITH limits AS (
    SELECT segment, min(limit_minutes) AS limit_minutes
    FROM open_data_records_load JOIN road_segments ON id_trc = segment
    WHERE limit_minutes > 0
    GROUP BY segment
)
SELECT segment, limit_minutes, count(plaque) AS stays,
    count(*) FILTER (duration_seconds > 60::BIGINT * limit_minutes) AS overstays,
    count(*) FILTER (duration_seconds > 60::BIGINT * limit_minutes AND NOT flagged)
        AS unflagged_overstays,
    median(nullif(duration_seconds, 0)) AS median_seconds
FROM limits LEFT JOIN parking_stays USING (segment)
GROUP BY ALL
