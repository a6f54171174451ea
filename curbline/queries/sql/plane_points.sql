-- Every located position in the data set, in EPSG:32188 metres.
-- The weights are Krüger's series evaluated for the GRS80 ellipsoid.
WITH positions AS (
    SELECT longitude::VARCHAR::DOUBLE AS lon, latitude::VARCHAR::DOUBLE AS lat FROM plate_reads
    UNION SELECT longitude::VARCHAR::DOUBLE, latitude::VARCHAR::DOUBLE FROM normalize_patrol_feed
    UNION SELECT v.x, v.y FROM (SELECT unnest(vertices) AS v FROM road_editions)
), conformal AS (
    SELECT *, radians(lon + 73.5) AS dlon,
        sinh(asinh(tan(radians(lat))) - e * atanh(e * sin(radians(lat)))) AS tau
    FROM positions, (SELECT 8.18191910428158e-2 AS e)
    WHERE lat BETWEEN 44 AND 47 AND lon BETWEEN -75 AND -72
), spherical AS (
    SELECT lon, lat, atan2(tau, cos(dlon)) AS xi,
        asinh(sin(dlon) / sqrt(tau * tau + cos(dlon) * cos(dlon))) AS eta
    FROM conformal
)
SELECT lon, lat,
    304800 + radius * (eta + a1 * cos(2 * xi) * sinh(2 * eta) + a2 * cos(4 * xi) * sinh(4 * eta)
        + a3 * cos(6 * xi) * sinh(6 * eta) + a4 * cos(8 * xi) * sinh(8 * eta)) AS x,
    radius * (xi + a1 * sin(2 * xi) * cosh(2 * eta) + a2 * sin(4 * xi) * cosh(4 * eta)
        + a3 * sin(6 * xi) * cosh(6 * eta) + a4 * sin(8 * xi) * cosh(8 * eta)) AS y
FROM spherical, (
    SELECT 0.9999 * 6.367449145771048e6 AS radius, 8.377318247285513e-4 AS a1,
        7.608527848379248e-7 AS a2, 1.1976455208553e-9 AS a3, 2.4291706548e-12 AS a4
)
