WITH compared AS (
    SELECT c.building_id, c.period, c.slot, c.amount, count(*)::INT AS history_months,
        median(h.amount::DECIMAL(13, 3)) AS usual
    FROM import_monthly_costs c
    JOIN import_monthly_costs h
        ON h.building_id = c.building_id AND h.slot = c.slot
        AND datediff('month', h.period, c.period) BETWEEN 1 AND 6
    GROUP BY ALL
)
SELECT *, amount / usual AS ratio
FROM compared
WHERE history_months >= 3 AND amount > 2 * usual
