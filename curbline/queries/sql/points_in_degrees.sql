-- Mirrored positions and road stations, turned from EPSG:32188 metres back into degrees.
WITH points AS (
    SELECT 2 * foot_x - x AS x, 2 * foot_y - y AS y FROM closest_roads
    UNION SELECT x, y FROM station_points
), scaled AS (
    SELECT *, y / radius AS n, (x - 304800) / radius AS e
    FROM points, (
        SELECT 0.9999 * 6.367449145771048e6 AS radius, 8.377321681620316e-4 AS b1,
            5.905870210016955e-8 AS b2, 1.673482689977e-10 AS b3
    )
), spherical AS (
    SELECT x, y,
        n - b1 * sin(2 * n) * cosh(2 * e) - b2 * sin(4 * n) * cosh(4 * e)
            - b3 * sin(6 * n) * cosh(6 * e) AS xi,
        e - b1 * cos(2 * n) * sinh(2 * e) - b2 * cos(4 * n) * sinh(4 * e)
            - b3 * cos(6 * n) * sinh(6 * e) AS eta,
        asin(sin(xi) / cosh(eta)) AS chi
    FROM scaled
)
SELECT x, y, -73.5 + degrees(atan(sinh(eta) / cos(xi))) AS longitude,
    degrees(chi + 3.356551485597e-3 * sin(2 * chi) + 6.571873263e-6 * sin(4 * chi)
        + 1.76467e-8 * sin(6 * chi) + 5.39e-11 * sin(8 * chi)) AS latitude
FROM spherical
