WITH written AS (
    SELECT line_no, received_at, [building_id::VARCHAR, period::VARCHAR] AS key,
        unnest(['bank_fees', 'cleaning', 'administration', 'insurance', 'general_costs', 'water',
            'electricity']) AS field,
        trim(unnest([bank_fees, cleaning, administration, insurance, general_costs, water,
            electricity]), ' ') AS text
    FROM screened_costs
    WHERE coalesce(reason, 'repeat') = 'repeat'
), pointed AS (
    SELECT *, trim(if(regexp_matches(text, ',[^.]*$'), replace(replace(text, '.', ''), ',', '.'),
        replace(text, ',', '')), ' ') AS number,
        CASE WHEN regexp_full_match(number, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN try_cast(number AS DECIMAL(12, 2)) END AS amount
    FROM written
), fields AS (
    SELECT 'cost_file' AS source, line_no, received_at, key, field,
        if(amount > 0, amount::VARCHAR, NULL) AS value
    FROM pointed
    UNION ALL
    SELECT 'building_sheet', line_no, NULL, [building_id::VARCHAR],
        unnest(['building_name', 'address', 'unit_count', 'total_m2', 'active']),
        unnest([building_name, address, unit_count::VARCHAR, total_m2::VARCHAR, active::VARCHAR])
    FROM screened_buildings WHERE reason IS NULL
    UNION ALL
    SELECT 'unit_file', line_no, NULL, [building_id::VARCHAR, unit_no::VARCHAR],
        unnest(['floor_code', 'door', 'coefficient', 'unit_m2', 'active']),
        unnest([floor_code, door, coefficient::VARCHAR, unit_m2::VARCHAR, active::VARCHAR])
    FROM screened_units WHERE coalesce(reason, 'repeat') = 'repeat'
    UNION ALL
    SELECT 'resident_file', line_no, received_at, [dni::VARCHAR],
        unnest(['first_name', 'last_name', 'email', 'phone']),
        unnest([
            list_aggregate([upper(w[1]) || lower(w[2:]) FOR w IN split(name, ' ')], 'string_agg', ' ')
            FOR name IN [first_name, last_name]
        ] || [lower(replace(replace(replace(email, ' ', '_'), '__', '_'), '_@', '@')), phone])
    FROM screened_residents WHERE dni IS NOT NULL
    UNION ALL
    SELECT 'payment_file', line_no, received_at, [payment_id::VARCHAR],
        unnest(['paid_on', 'account_no', 'amount']),
        unnest([paid_on::VARCHAR, account_no, amount::VARCHAR])
    FROM screened_payments WHERE fault IS NULL
)
SELECT source, line_no, field, first(line_no) OVER copies AS kept_line_no,
    first(value) OVER copies AS kept_value, value AS ignored_value
FROM fields
WINDOW copies AS (PARTITION BY source, key, field ORDER BY received_at, line_no)
QUALIFY kept_value IS DISTINCT FROM ignored_value
