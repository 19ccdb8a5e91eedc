SELECT r.payment_id, r.account_no, r.paid_on, r.amount, o.payment_id AS original_id,
    o.paid_on AS original_paid_on
FROM import_payments r
LEFT JOIN import_payments o
    ON o.account_no = r.account_no AND o.amount = -r.amount
    AND r.paid_on - o.paid_on BETWEEN 0 AND 7
WHERE r.amount < 0 AND r.paid_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.payment_id ORDER BY o.paid_on DESC, o.payment_id DESC) = 1
