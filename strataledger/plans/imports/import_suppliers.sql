SELECT line_no AS supplier_id, building_id,
    nullif(trim(COLUMNS('cost_type|company|description'), ' '), '')
FROM supplier_sheet JOIN building_names ON name_key = lower(trim(building_name, ' '))
WHERE trim(cost_type, ' ') <> ''
