WITH scored AS (
    SELECT *, row_number() OVER trace AS place, (sum(-hand) OVER trace)::BIGINT AS total
    FROM handed_reads
    WINDOW trace AS (PARTITION BY sk_d_vehicule ORDER BY horodatage_lecture, sk_f_lect)
), ends AS (
    SELECT *, total - min(total + hand) OVER (PARTITION BY sk_d_vehicule ORDER BY place) AS score
    FROM scored
), best_ends AS (
    SELECT * FROM ends WHERE score >= 20
    QUALIFY row_number() OVER (PARTITION BY sk_d_vehicule ORDER BY score DESC, place) = 1
)
SELECT sk_d_vehicule, a.sk_f_lect AS first_key, b.sk_f_lect AS last_key,
    a.horodatage_lecture AS start_time, b.horodatage_lecture AS end_time,
    b.place - a.place + 1 AS read_count, score
FROM scored AS a JOIN best_ends AS b USING (sk_d_vehicule)
WHERE a.place <= b.place AND b.total - a.total - a.hand = score
QUALIFY a.place = max(a.place) OVER (PARTITION BY sk_d_vehicule)
