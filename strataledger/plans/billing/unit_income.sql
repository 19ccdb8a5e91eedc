-- Each dated payment, once for every unit that holds its account.
SELECT building_id, date_trunc('month', paid_on)::DATE AS period, door, amount
FROM import_payments
JOIN import_unit_accounts USING (account_no)
JOIN import_units USING (unit_id, building_id)
WHERE paid_on IS NOT NULL
