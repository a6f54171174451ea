SELECT greatest(max(sk_f_lect), 0) AS last_key,
    max(horodatage_lecture) FILTER (techno = 'Genetec') AS latest,
    coalesce(latest, TIMESTAMPTZ '2021-01-01 00:00:00-05') AS mark
FROM plate_reads
