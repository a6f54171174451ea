WITH lists AS (
    SELECT request_id, id_projet,
        coalesce(list(DISTINCT plaque) FILTER (plaque <> 'NULL'), []) AS plates
    FROM study_requests LEFT JOIN covered_reads USING (request_id, id_projet)
    GROUP BY ALL
)
SELECT a.request_id AS request_a, b.request_id AS request_b,
    a.id_projet = b.id_projet AS same_project, len(a.plates) AS plates_a, len(b.plates) AS plates_b,
    len(list_intersect(a.plates, b.plates)) AS shared,
    shared / nullif(plates_a + plates_b - shared, 0) AS jaccard
FROM lists AS a JOIN lists AS b ON a.request_id < b.request_id
