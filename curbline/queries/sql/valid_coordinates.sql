-- Every coordinate text in the data set that can be stored, rounded half-even in whole numbers.
WITH texts AS (
    SELECT unnest([latitude, longitude]) AS text FROM patrol_feed
    UNION SELECT unnest([latitude, longitude]) FROM scan_feed
    UNION SELECT unnest([latitude, longitude]) FROM feed_folder_scan
    UNION SELECT unnest([lon, lat]) FROM fix_coordinates
), cut AS (
    SELECT text, split_part(text, '.', 2) AS decimals, rtrim(decimals[11:], '0') AS rest,
        try_cast(ltrim(split_part(text, '.', 1), '-') || rpad(decimals, 10, '0') AS BIGINT) AS units
    FROM texts
    WHERE regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
), rounded AS (
    SELECT text, units + (rest > '5' OR rest = '5' AND units % 2 = 1)::INTEGER AS units FROM cut
)
SELECT text,
    try_cast(if(text[1] = '-', -units, units) * 0.0000000001 AS DECIMAL(12, 10)) AS degrees
FROM rounded
WHERE units < 1000000000000
