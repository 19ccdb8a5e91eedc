SELECT line_no AS unit_id, 'parking' AS kind, building_id, parking_m2 AS annex_m2, coefficient
FROM screened_units
WHERE reason IS NULL AND lower(has_parking) = 'si' AND parking_m2 > 0
UNION ALL
SELECT line_no, 'storage', building_id, storage_m2, coefficient
FROM screened_units
WHERE reason IS NULL AND lower(has_storage) = 'si' AND storage_m2 > 0
