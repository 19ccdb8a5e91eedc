WITH billed AS (
    SELECT unit_id, building_id, period, account_no
    FROM import_units
    JOIN import_unit_accounts USING (unit_id, building_id)
    JOIN screened_costs USING (building_id)
    WHERE active AND reason IS NULL AND period IN (SELECT period FROM named_runs)
)
SELECT payment_id, paid_on, amount, unit_id, building_id, period
FROM import_payments p
LEFT JOIN billed b ON b.account_no = p.account_no AND b.period = date_trunc('month', paid_on)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY unit_id) = 1
