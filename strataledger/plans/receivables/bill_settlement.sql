WITH running AS (
    SELECT unit_id, period, paid_on, amount,
        round(sum(amount) OVER (PARTITION BY unit_id, period ORDER BY paid_on), 2) AS so_far
    FROM match_payments
), covered AS (
    SELECT unit_id, period, building_id, total, first_due, second_due,
        round(coalesce(sum(amount), 0), 2)::DECIMAL(18, 2) AS paid,
        min(paid_on) FILTER (so_far >= total) AS reached_on
    FROM billing_rollforward LEFT JOIN running USING (unit_id, period)
    GROUP BY unit_id, period, building_id, total, first_due, second_due
)
SELECT unit_id, period, building_id, total, paid, (total - paid)::DECIMAL(18, 2) AS outstanding,
    if(total > 0 AND paid >= total, reached_on, NULL) AS settled_on,
    CASE
        WHEN total <= 0 THEN 'nothing_due'
        WHEN paid <= 0 THEN 'unpaid'
        WHEN paid < total THEN 'partial'
        WHEN reached_on > second_due THEN 'late'
        WHEN reached_on > first_due THEN 'grace'
        ELSE 'on_time'
    END AS status
FROM covered
