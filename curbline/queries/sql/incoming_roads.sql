-- The last sound GeoJSON feature of each segment id.
WITH documents AS (
    SELECT file_id, published_at, CASE WHEN json_valid(json_text) THEN json_text::JSON END AS body
    FROM road_files
), features AS (
    SELECT file_id, published_at, unnest(json_extract(body, '$.features[*]')) AS feature,
        generate_subscripts(json_extract(body, '$.features[*]'), 1) AS place
    FROM documents
), properties AS (
    SELECT file_id, place, lower(p.key) AS name,
        CASE WHEN p.type = 'VARCHAR' THEN p.value ->> '$' END AS text,
        CASE WHEN p.type IN ('BIGINT', 'UBIGINT') THEN try_cast(p.value AS BIGINT) END AS number
    FROM features, json_each(feature, '$.properties') AS p
), described AS (
    SELECT file_id, place,
        max(number) FILTER (name = 'id_trc') AS segment,
        max(text) FILTER (name = 'nom_voie') AS nom_voie,
        max(text) FILTER (name = 'arrondissement') AS arrondissement,
        try_cast(max(number) FILTER (name = 'classe') AS INTEGER) AS classe,
        try_cast(max(number) FILTER (name = 'sens_cir') AS INTEGER) AS sens_cir,
        try_cast(max(number) FILTER (name = 'nb_places') AS INTEGER) AS nb_places
    FROM properties
    GROUP BY file_id, place
), lines AS (
    SELECT file_id, place, published_at,
        json_extract(feature, '$.geometry.coordinates[*]') AS positions
    FROM features
    WHERE (feature ->> '$.geometry.type') = 'LineString'
)
SELECT described.* EXCLUDE (place),
    [{'x': try_cast(p ->> 0 AS DOUBLE), 'y': try_cast(p ->> 1 AS DOUBLE)} FOR p IN positions]
        AS vertices
FROM described JOIN lines USING (file_id, place)
WHERE segment IS NOT NULL AND len(positions) >= 2 AND len(positions) = len([
    p FOR p IN positions
    IF json_type(p, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(p, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
])
QUALIFY row_number() OVER (
    PARTITION BY segment ORDER BY published_at DESC, file_id DESC, place DESC
) = 1
