-- What each bill newly charges.
SELECT unit_id, period, building_id,
    round(ordinary::DECIMAL(28, 2) * coalesce(coefficient, 0) * 0.01, 2)::DECIMAL(18, 2)
        AS ordinary,
    round(extra::DECIMAL(28, 2) * coalesce(coefficient, 0) * 0.01, 2)::DECIMAL(18, 2) AS extra
FROM import_units JOIN rollup_costs USING (building_id)
WHERE active AND period IN (SELECT period FROM named_runs)
