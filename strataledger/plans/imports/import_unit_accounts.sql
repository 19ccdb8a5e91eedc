SELECT unit_id, building_id, account_no
FROM import_units
LEFT JOIN (SELECT * FROM screened_accounts WHERE reason IS NULL) USING (unit_id)
QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY received_at DESC, line_no DESC) = 1
