WITH entries AS (
    SELECT unit_id, issued_on AS entry_date, period, unnest([1, 2, 3]) AS turn,
        unnest(['ordinary', 'extra', 'interest']) AS kind,
        unnest([ordinary, extra, interest])::DECIMAL(23, 3) AS amount
    FROM billing_rollforward
    UNION ALL BY NAME
    SELECT unit_id, paid_on AS entry_date, 'payment' AS kind, payment_id, -amount AS amount
    FROM match_payments
    WHERE unit_id IS NOT NULL
)
SELECT unit_id, row_number() OVER in_turn AS entry_no, entry_date, kind, payment_id, amount,
    (sum(amount) OVER in_turn)::DECIMAL(23, 3) AS balance
FROM entries
WHERE amount <> 0 OR kind = 'payment'
WINDOW in_turn AS (PARTITION BY unit_id ORDER BY entry_date, payment_id NULLS FIRST, period, turn)
