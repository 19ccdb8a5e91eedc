SELECT building_id, building_name, address, unit_count, total_m2, active
FROM screened_buildings
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY line_no) = 1
