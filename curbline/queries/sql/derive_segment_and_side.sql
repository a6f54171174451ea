SELECT sk_f_lect, coalesce(segment::VARCHAR, r.no_troncon_derive) AS no_troncon_derive, side
FROM plate_reads AS r LEFT JOIN road_reads USING (sk_f_lect)
