WITH RECURSIVE ends AS (
    SELECT segment, unnest([first_vertex, last_vertex]) AS vertex FROM usable_roads
), touching AS MATERIALIZED (
    SELECT DISTINCT p.segment AS a, q.segment AS b FROM ends AS p JOIN ends AS q USING (vertex)
), reached (segment, source) AS (
    SELECT segment, segment FROM usable_roads
    UNION SELECT b, source FROM reached JOIN touching ON a = segment WHERE source < b
)
SELECT segment, component, count(*) OVER piece AS component_segments,
    sum(length_m) OVER piece AS component_length_m
FROM (SELECT segment, min(source) AS component FROM reached GROUP BY segment)
JOIN usable_roads USING (segment)
WINDOW piece AS (PARTITION BY component)
