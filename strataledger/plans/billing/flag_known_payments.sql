SELECT payment_id, account_no, EXISTS (
    SELECT 1 FROM import_unit_accounts a JOIN import_units USING (unit_id)
    WHERE active AND a.account_no = p.account_no
) AS known
FROM import_payments p
