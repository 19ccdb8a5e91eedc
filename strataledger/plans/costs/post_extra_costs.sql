SELECT posting_id, building_id, period,
    6000 + row_number() OVER (ORDER BY posting_id) AS invoice_no,
    nullif(trim(COLUMNS('cost_type|company|description'), ' '), ''),
    instalment_no, instalment_count, amount
FROM (SELECT DISTINCT * FROM extra_costs) e
JOIN screened_costs c
    ON c.reason IS NULL
    AND c.name_key = lower(trim(e.building_name, ' '))
    AND c.month_key = lower(trim(e.month_name, ' '))
    AND c.period_year = e.period_year
WHERE amount IS NOT NULL
