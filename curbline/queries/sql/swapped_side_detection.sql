SELECT sk_d_vehicule, date_trunc('month', date_lecture)::DATE AS month_start,
    count(*) FILTER (hand = 1) AS right_reads, count(*) FILTER (hand = -1) AS left_reads,
    left_reads / count(*) AS left_share, count(*) >= 20 AND 3 * left_reads > 2 * count(*) AS suspect
FROM handed_reads
GROUP BY 1, 2
