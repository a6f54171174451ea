-- The reads on roads with their lap number, over all time and over the fault's period alone.
WITH scoped AS (
    SELECT 'all' AS scope, * FROM road_reads
    UNION ALL
    SELECT 'period', * FROM road_reads
    WHERE horodatage_lecture > TIMESTAMPTZ '2023-01-01 00:00:00-05'
        AND horodatage_lecture <= TIMESTAMPTZ '2023-10-18 13:40:00-04'
), paused AS (
    SELECT *, micros - lag(micros) OVER (
        PARTITION BY scope, sk_d_vehicule, segment ORDER BY micros, sk_f_lect
    ) AS pause
    FROM scoped
)
SELECT *, (1 + count(*) FILTER (pause > 120000000) OVER (
    PARTITION BY scope, sk_d_vehicule, segment ORDER BY micros, sk_f_lect
))::INTEGER AS tour
FROM paused
