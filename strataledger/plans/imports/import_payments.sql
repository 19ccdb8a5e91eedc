SELECT payment_id, paid_on, account_no, amount, received_at
FROM screened_payments
WHERE reason IS NULL
