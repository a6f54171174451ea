SELECT DISTINCT sk_d_vehicule, horodatage_lecture, plaque, latitude, longitude, ind_infraction,
    date_lecture
FROM normalize_patrol_feed
