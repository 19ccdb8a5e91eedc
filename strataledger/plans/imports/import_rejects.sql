WITH reasons AS (
    SELECT 'building_sheet' AS source, line_no, coalesce(reason, CASE
        WHEN line_no > min(line_no) OVER (PARTITION BY building_id, reason) THEN 'repeat' END)
        AS reason
    FROM screened_buildings
    UNION ALL SELECT 'unit_file', line_no, reason FROM screened_units
    UNION ALL SELECT 'account_file', line_no, reason FROM screened_accounts
    UNION ALL SELECT 'resident_file', line_no, 'bad_id' FROM screened_residents WHERE dni IS NULL
    UNION ALL SELECT 'payment_file', line_no, reason FROM screened_payments
    UNION ALL SELECT 'cost_file', line_no, reason FROM screened_costs
    UNION ALL
    SELECT 'supplier_sheet', line_no,
        if(trim(cost_type, ' ') <> '', 'unknown_building', 'missing_text')
    FROM supplier_sheet
    WHERE line_no NOT IN (SELECT supplier_id FROM import_suppliers)
)
SELECT * FROM reasons WHERE reason IS NOT NULL
