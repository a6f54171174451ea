SELECT segment, timezone('America/Montreal', horodatage_tour) AS began,
    plates / nb_places AS occupancy
FROM patrol_laps JOIN road_segments ON id_trc = segment
WHERE nb_places > 0
