-- The building that each lower-case name means.
SELECT lower(building_name) AS name_key, building_id, active AS building_active
FROM import_buildings
QUALIFY row_number() OVER (PARTITION BY lower(building_name) ORDER BY building_id) = 1
