WITH factors AS (
    SELECT c.slot, c.period, count(h.amount) AS pairs,
        coalesce(exp(avg(ln(c.amount::DOUBLE / h.amount::DOUBLE))), 1) AS monthly_factor
    FROM import_monthly_costs c
    LEFT JOIN import_monthly_costs h
        ON h.building_id = c.building_id AND h.slot = c.slot
        AND h.period = c.period - INTERVAL 1 MONTH
    GROUP BY c.slot, c.period
)
SELECT *, 100 * product(monthly_factor) OVER (PARTITION BY slot ORDER BY period) AS price_index
FROM factors
