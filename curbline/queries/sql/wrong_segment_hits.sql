SELECT sk_f_lect, sk_d_vehicule, segment, lag(segment) OVER trace AS previous_segment,
    lead(segment) OVER trace AS next_segment,
    CASE WHEN previous_segment = next_segment THEN next_segment END AS likely_segment
FROM road_reads
WHERE sk_d_vehicule NOT IN ('0', '1')
WINDOW trace AS (PARTITION BY sk_d_vehicule ORDER BY micros, sk_f_lect)
QUALIFY segment <> previous_segment AND segment <> next_segment
    AND micros - lag(micros) OVER trace <= 30000000 AND lead(micros) OVER trace - micros <= 30000000
