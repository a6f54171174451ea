SELECT techno, sk_d_vehicule, sk_f_lect, horodatage_lecture AS last_time,
    max(horodatage_lecture) OVER (PARTITION BY techno) AS vendor_mark,
    timezone('America/Montreal', vendor_mark) AS vendor_mark_local,
    (epoch_us(vendor_mark) - micros) // 1000000 AS lag_seconds
FROM timed_reads
QUALIFY row_number() OVER (
    PARTITION BY techno, sk_d_vehicule ORDER BY micros DESC, sk_f_lect DESC
) = 1
