SELECT sk_d_vehicule, (epoch_us(own_clock) - epoch_us(wall_clock)) // 60000000 AS error_minutes,
    count(*) AS record_count, min(horodatage_lecture) AS first_time,
    max(horodatage_lecture) AS last_time
FROM checked_patrol_records
WHERE source = 'feed' AND own_clock IS NOT NULL AND wall_clock IS NOT NULL
GROUP BY ALL
