SELECT sk_d_vehicule,
    to_timestamp((epoch_us(horodatage_lecture) // 900000000 - quarters) * 900) AS window_start,
    count(*) AS read_count, count(*) FILTER (ind_infraction = 1) AS infractions,
    count(*) FILTER (latitude = 0) AS no_fix, count(*) FILTER (plaque = 'NULL') AS no_plate
FROM normalize_patrol_feed, range(4) AS back (quarters)
GROUP BY ALL
