WITH charges AS (
    SELECT unit_id, period, ordinary + extra + interest AS worth,
        sum(ordinary + extra + interest) OVER (PARTITION BY unit_id ORDER BY period) AS charged
    FROM billing_rollforward
    WHERE ordinary + extra + interest > 0
), payments AS (
    SELECT payment_id, unit_id, paid_on, amount,
        sum(amount) OVER (PARTITION BY unit_id ORDER BY paid_on, payment_id) AS paid
    FROM match_payments
    WHERE amount > 0
)
SELECT payment_id, period AS charge_period, unit_id, paid_on,
    (least(paid, charged::DECIMAL(38, 3))
        - greatest(paid - amount, (charged - worth)::DECIMAL(38, 3)))::DECIMAL(13, 3) AS applied
FROM payments JOIN charges USING (unit_id)
WHERE paid > (charged - worth)::DECIMAL(38, 3) AND charged::DECIMAL(38, 3) > paid - amount
