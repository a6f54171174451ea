SELECT * EXCLUDE (source, wall_clock, own_clock, own_instant, valid)
FROM checked_patrol_records
WHERE source = 'feed' AND valid AND horodatage_lecture > TIMESTAMPTZ '2021-01-01 00:00:00-05'
