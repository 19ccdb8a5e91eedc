WITH weeks AS (
    SELECT paid_on - dayofweek(paid_on)::INT AS week_start, count(*) AS payments,
        sum(amount)::DECIMAL(23, 3) AS amount,
        count(*) FILTER (make_timestamp(epoch_us(received_at))::DATE - paid_on > 3) AS late_payments
    FROM import_payments
    WHERE paid_on IS NOT NULL
    GROUP BY 1
)
SELECT week_start, payments, amount, (
    SELECT sum(e.amount) FROM weeks e WHERE w.week_start - e.week_start BETWEEN 0 AND 21
)::DECIMAL(23, 3) AS four_week_amount, late_payments
FROM weeks w
