-- Each holiday can put a date off by at most three days, which bounds the search.
WITH days AS (
    SELECT paid_on, paid_on + unnest(range((SELECT 3 * count(*) + 3 FROM holidays)))::INT AS day
    FROM (SELECT DISTINCT paid_on FROM import_payments)
), rolled AS (
    SELECT paid_on, min(day) AS value_date
    FROM days ANTI JOIN holidays ON holiday_on = day
    WHERE isodow(day) < 6
    GROUP BY paid_on
)
SELECT payment_id, paid_on, value_date, (value_date - paid_on)::INT AS days_moved
FROM import_payments LEFT JOIN rolled USING (paid_on)
