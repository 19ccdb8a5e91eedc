SELECT payment_id, lag(payment_id) OVER equals AS previous_payment_id, account_no, amount, paid_on,
    (paid_on - lag(paid_on) OVER equals)::INT AS days_apart
FROM import_payments
WHERE paid_on IS NOT NULL AND amount > 0
WINDOW equals AS (PARTITION BY account_no, amount ORDER BY paid_on, payment_id)
QUALIFY days_apart <= 3
