SELECT 'eez' AS layer_name, * FROM eez
UNION ALL BY NAME SELECT 'ebsa' AS layer_name, * FROM ebsa
UNION ALL BY NAME SELECT 'mpa' AS layer_name, * FROM mpa
UNION ALL BY NAME SELECT 'seagrass' AS layer_name, * FROM seagrass
UNION ALL BY NAME SELECT 'seagrass_zones' AS layer_name, * FROM seagrass_zones
