-- The edges of the sound zones, in whole numbers of 1e-12 degrees.
WITH texts AS (
    SELECT zone_id, [
        [regexp_extract_all(point, '\S+') FOR point IN string_split(ring, ',')]
        FOR ring IN regexp_extract_all(boundary_wkt, '\(([^()]*)\)', 1)
    ] AS rings
    FROM study_zones
    WHERE regexp_full_match(
        boundary_wkt, '(?i)\s*POLYGON\s*\(\s*\([^()]*\)(\s*,\s*\([^()]*\))*\s*\)\s*'
    )
), rings AS (
    SELECT zone_id, [
        [(try_cast(number AS DECIMAL(18, 12))::DECIMAL(38, 12) * 1000000000000)::HUGEINT
            FOR number IN point]
        FOR point IN ring
    ] AS points
    FROM (SELECT zone_id, unnest(rings) AS ring FROM texts)
), sound_rings AS (
    SELECT * FROM rings
    QUALIFY bool_and(
        len(points) >= 4 AND points[1] IS NOT DISTINCT FROM points[-1]
        AND len([p FOR p IN points IF len(p) <> 2 OR list_count(p) <> 2]) = 0
    ) OVER (PARTITION BY zone_id)
)
SELECT zone_id, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (SELECT zone_id, unnest(points[:-2]) AS a, unnest(points[2:]) AS b FROM sound_rings)
