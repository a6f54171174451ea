-- DuckDB's edit distance counts bytes, so single edits are spelled out in code points.
WITH close AS MATERIALIZED (
    SELECT DISTINCT a.plaque AS plate_a, b.plaque AS plate_b, date_lecture
    FROM located_reads AS a JOIN located_reads AS b USING (date_lecture)
    WHERE sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 5
        AND a.plaque < b.plaque AND 'NULL' NOT IN (a.plaque, b.plaque)
)
SELECT plate_a, plate_b, count(*) AS day_count, min(date_lecture) AS first_date
FROM close
WHERE list_bool_or([
    left(plate_a, i) = left(plate_b, i) AND (
        substr(plate_a, i + 2) = substr(plate_b, i + 2)
        OR substr(plate_a, i + 1) = substr(plate_b, i + 2)
        OR substr(plate_a, i + 2) = substr(plate_b, i + 1))
    FOR i IN range(length(plate_a) + 1)
])
GROUP BY ALL
