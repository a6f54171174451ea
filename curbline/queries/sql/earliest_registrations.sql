SELECT * FROM plate_registry
WHERE plaque <> 'NULL'
QUALIFY id_plaque = min(id_plaque) OVER (PARTITION BY id_projet, plaque)
