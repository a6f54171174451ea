WITH RECURSIVE points AS (
    SELECT sk_f_lect, x, y FROM located_reads WHERE ind_infraction = 1
), neighbours AS MATERIALIZED (
    SELECT a.sk_f_lect AS a, b.sk_f_lect AS b
    FROM points AS a JOIN points AS b ON b.x BETWEEN a.x - 16 AND a.x + 16
    WHERE sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 15
), core AS MATERIALIZED (
    SELECT a AS sk_f_lect FROM neighbours GROUP BY a HAVING count(*) >= 5
), reached (sk_f_lect, source) AS (
    SELECT sk_f_lect, sk_f_lect FROM core
    UNION
    SELECT b, source FROM reached JOIN core USING (sk_f_lect) JOIN neighbours ON a = sk_f_lect
)
SELECT sk_f_lect,
    CASE
        WHEN sk_f_lect IN (SELECT * FROM core) THEN 'core'
        WHEN min(source) IS NOT NULL THEN 'border'
        ELSE 'noise'
    END AS kind,
    min(source) AS hotspot
FROM points LEFT JOIN reached USING (sk_f_lect)
GROUP BY sk_f_lect
