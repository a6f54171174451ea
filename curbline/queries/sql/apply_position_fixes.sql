WITH latest AS (
    SELECT sk_f_lect, fix_id, x.degrees AS new_longitude, y.degrees AS new_latitude
    FROM fix_coordinates
    JOIN valid_coordinates AS x ON x.text = lon
    JOIN valid_coordinates AS y ON y.text = lat
    QUALIFY row_number() OVER (PARTITION BY sk_f_lect ORDER BY issued_at DESC, fix_id DESC) = 1
)
SELECT sk_f_lect, fix_id, coalesce(new_longitude, longitude) AS longitude,
    coalesce(new_latitude, latitude) AS latitude
FROM plate_reads LEFT JOIN latest USING (sk_f_lect)
