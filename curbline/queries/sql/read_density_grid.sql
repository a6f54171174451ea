SELECT cell_m, floor(x / cell_m)::BIGINT AS cell_x, floor(y / cell_m)::BIGINT AS cell_y,
    count(*) AS read_count, count(*) FILTER (ind_infraction = 1) AS infractions,
    count(DISTINCT nullif(plaque, 'NULL')) AS plates, count(DISTINCT date_lecture) AS days_seen
FROM located_reads, (VALUES (50), (250), (1000)) AS sizes (cell_m)
GROUP BY ALL
