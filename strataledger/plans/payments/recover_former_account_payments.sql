SELECT payment_id, account_no, paid_on, amount, min(unit_id) AS unit_id,
    count(DISTINCT unit_id) AS candidates
FROM import_payments
ANTI JOIN import_unit_accounts USING (account_no)
JOIN account_history USING (account_no)
WHERE paid_on >= make_timestamp(epoch_us(valid_from))::DATE
    AND paid_on < make_timestamp(epoch_us(valid_to))::DATE
GROUP BY payment_id, account_no, paid_on, amount
