WITH spent AS (
    SELECT building_id, year(period)::INT AS cost_year, cost_type, amount FROM import_monthly_costs
    UNION ALL
    SELECT building_id, year(period)::INT, 'extraordinario', amount FROM post_extra_costs
)
SELECT building_id, cost_year, cost_type, count(*) AS lines, sum(amount)::DECIMAL(18, 2) AS amount
FROM spent
GROUP BY CUBE (building_id, cost_year, cost_type)
HAVING count(*) > 0
