-- Every time text in the data set that has the right form and is on the calendar.
-- Read as local time, it is daylight time only if that reading is consistent with itself.
WITH texts AS (
    SELECT unnest([timestamp_utc, timestamp_local]) AS text FROM patrol_feed
    UNION SELECT unnest([timestamp_utc, timestamp_local]) FROM feed_folder_scan
    UNION SELECT time_seen FROM scan_feed
)
SELECT text, try_cast(text AS TIMESTAMP) AS written, timezone('UTC', written) AS as_utc,
    if(timezone('America/Montreal', as_utc + INTERVAL 4 HOUR) = written,
        as_utc + INTERVAL 4 HOUR, as_utc + INTERVAL 5 HOUR) AS as_local
FROM texts
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
    AND year(written) >= 1
