-- Each position's nearest road in each edition.
SELECT *, CASE WHEN leftwards > 0.001 THEN -1 WHEN leftwards < -0.001 THEN 1 ELSE 0 END AS side
FROM (
    SELECT * FROM edge_offsets
    QUALIFY offset_m <= min(offset_m) OVER (PARTITION BY edition, lon, lat) + 0.000001
)
QUALIFY row_number() OVER (PARTITION BY edition, lon, lat ORDER BY segment, place) = 1
