WITH offences AS (
    SELECT DISTINCT plaque, date_lecture AS day
    FROM plate_reads
    WHERE ind_infraction = 1 AND plaque <> 'NULL'
), periods AS (
    SELECT plaque, a.day, count(*) AS days
    FROM offences AS a JOIN offences AS b USING (plaque)
    WHERE a.day - b.day BETWEEN 0 AND 29
    GROUP BY ALL
)
SELECT plaque, count(*) AS offence_days, max(day) AS last_offence, max(days) AS peak_days,
    first(day ORDER BY days DESC, day) AS peak_end
FROM periods
GROUP BY plaque
HAVING count(*) >= 2
