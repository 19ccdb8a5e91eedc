SELECT building_id, period, slot,
    row_number() OVER (ORDER BY lower(building_name), period, slot) AS invoice_no, amount
FROM import_monthly_costs JOIN import_buildings USING (building_id)
