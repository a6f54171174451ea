WITH totals AS (
    SELECT sk_d_vehicule, count(*) AS read_count, max(horodatage_lecture) AS last_time
    FROM normalize_patrol_feed
    GROUP BY sk_d_vehicule
), fixes AS (
    SELECT DISTINCT ON (sk_d_vehicule)
        sk_d_vehicule, horodatage_lecture AS fix_time, latitude, longitude
    FROM normalize_patrol_feed
    WHERE latitude <> 0
    ORDER BY horodatage_lecture DESC, file_path DESC, line_no DESC
)
SELECT * FROM totals LEFT JOIN fixes USING (sk_d_vehicule)
