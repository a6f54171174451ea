SELECT sk_f_lect,
    max(segment) FILTER (edition = 'current') AS old_segment,
    max(segment) FILTER (edition = 'merged') AS new_segment,
    CASE WHEN old_segment IS NULL THEN 'gained' WHEN new_segment IS NULL THEN 'lost' ELSE 'moved'
    END AS outcome
FROM timed_reads JOIN closest_roads USING (lon, lat)
WHERE offset_m <= 10
GROUP BY sk_f_lect
HAVING old_segment IS DISTINCT FROM new_segment
