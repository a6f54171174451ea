WITH RECURSIVE links AS MATERIALIZED (
    SELECT plate_a AS a, plate_b AS b FROM misread_plate_pairs
    UNION SELECT plate_b, plate_a FROM misread_plate_pairs
), related (plaque, relative) AS (
    SELECT a, a FROM links
    UNION SELECT plaque, b FROM related JOIN links ON a = relative
), counts AS (
    SELECT plaque, count(*) AS reads FROM plate_reads GROUP BY plaque
)
SELECT own.plaque, own.reads AS read_count,
    first(relative ORDER BY other.reads DESC, relative) AS canonical, count(*) AS group_size
FROM related
JOIN counts AS own ON own.plaque = related.plaque
JOIN counts AS other ON other.plaque = relative
GROUP BY ALL
