WITH placed AS (
    SELECT *, coalesce(arrondissement, '') AS area, strftime(date_lecture, '%Y-%m') AS month
    FROM road_reads JOIN road_segments ON id_trc = segment
), worst AS (
    SELECT area, month, segment AS worst_segment
    FROM placed
    WHERE ind_infraction = 1
    GROUP BY segment, ROLLUP (area, month)
    QUALIFY row_number() OVER (PARTITION BY area, month ORDER BY count(*) DESC, segment) = 1
), totals AS (
    SELECT area, month, count(*) AS read_count, count(DISTINCT nullif(plaque, 'NULL')) AS plates,
        count(*) FILTER (ind_infraction = 1) AS infractions,
        infractions / nullif(count(ind_infraction), 0) AS infraction_rate
    FROM placed
    GROUP BY ROLLUP (area, month)
    HAVING count(*) > 0
)
SELECT (t.area IS NOT NULL)::INTEGER + (t.month IS NOT NULL)::INTEGER AS depth,
    coalesce(t.area, '*') AS district, coalesce(t.month, '*') AS period,
    read_count, plates, infractions, infraction_rate, worst_segment
FROM totals AS t
LEFT JOIN worst AS w ON t.area IS NOT DISTINCT FROM w.area AND t.month IS NOT DISTINCT FROM w.month
