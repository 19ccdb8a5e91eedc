-- Division of decimals is inexact here, so the quotient is rounded in whole numbers.
WITH per_m2 AS (
    SELECT building_id, period,
        ((((sum(amount) * 20000)::HUGEINT + total_m2) // (2 * total_m2))::DECIMAL(30, 0)
            * 0.0001)::DECIMAL(18, 4) AS cost_per_m2
    FROM import_monthly_costs JOIN import_buildings USING (building_id)
    GROUP BY building_id, period, total_m2
)
SELECT *, median(cost_per_m2::DOUBLE) OVER (PARTITION BY period) AS period_median,
    (rank() OVER (PARTITION BY period ORDER BY cost_per_m2) - 1)
        / count(*) OVER (PARTITION BY period) AS cheaper_share
FROM per_m2
