SELECT plaque, count(*) AS estimated_reads, (sum(count(*)) OVER ())::BIGINT AS total_reads
FROM plate_reads
GROUP BY plaque
QUALIFY 1000 * estimated_reads >= total_reads
