SELECT account_no, count(*) AS payments, sum(amount)::DECIMAL(23, 3) AS amount,
    min(paid_on) AS first_paid_on, max(paid_on) AS last_paid_on,
    count(DISTINCT date_trunc('month', paid_on)) AS months,
    EXISTS (SELECT 1 FROM screened_accounts a WHERE a.account_no = p.account_no) AS listed
FROM import_payments p ANTI JOIN import_unit_accounts USING (account_no)
GROUP BY account_no
