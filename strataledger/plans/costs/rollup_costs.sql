WITH parts AS (
    SELECT building_id, period FROM screened_costs WHERE reason IS NULL
    UNION ALL BY NAME SELECT building_id, period, amount AS line FROM import_monthly_costs
    UNION ALL BY NAME SELECT building_id, period, amount AS posting FROM post_extra_costs
)
SELECT building_id, period, count(line) AS line_count,
    coalesce(sum(line), 0)::DECIMAL(18, 2) AS ordinary,
    coalesce(sum(posting), 0)::DECIMAL(18, 2) AS extra,
    coalesce(sum(coalesce(line, posting)), 0)::DECIMAL(18, 2) AS total
FROM parts
GROUP BY building_id, period
