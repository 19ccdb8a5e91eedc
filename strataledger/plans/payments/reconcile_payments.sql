WITH holders AS (
    SELECT account_no, bool_or(active) AS any_active
    FROM import_unit_accounts JOIN import_units USING (unit_id)
    GROUP BY account_no
)
SELECT date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS received_month,
    CASE
        WHEN fault IS NOT NULL THEN 'rejected'
        WHEN reason = 'repeat' THEN 'repeat'
        WHEN any_active IS NULL THEN 'unknown_account'
        WHEN NOT any_active THEN 'closed_unit'
        WHEN p.paid_on IS NULL THEN 'no_date'
        WHEN unit_id IS NULL THEN 'no_bill'
        ELSE 'matched'
    END AS outcome,
    count(*) AS lines, (sum(p.amount) FILTER (fault IS NULL))::DECIMAL(23, 3) AS amount
FROM screened_payments p
LEFT JOIN holders USING (account_no)
LEFT JOIN match_payments USING (payment_id)
GROUP BY 1, 2
