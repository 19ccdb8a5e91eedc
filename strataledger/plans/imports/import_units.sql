SELECT line_no AS unit_id, building_id, unit_no, floor_code, door, coefficient, unit_m2, active
FROM screened_units
WHERE reason IS NULL
