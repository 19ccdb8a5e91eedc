SELECT unit_id, period, building_id, count(*) AS payments, sum(amount)::DECIMAL(23, 3) AS amount,
    min(paid_on) AS first_paid_on, max(paid_on) AS last_paid_on
FROM match_payments
WHERE unit_id IS NOT NULL
GROUP BY unit_id, period, building_id
