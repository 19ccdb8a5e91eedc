WITH sums AS (
    SELECT building_id, period, total AS costs,
        coalesce(sum(c.ordinary + c.extra), 0)::DECIMAL(18, 2) AS billed,
        round(total * (100 - coalesce(sum(coefficient), 0)) * 0.01, 2)::DECIMAL(18, 2) AS share_gap
    FROM rollup_costs
    LEFT JOIN unit_charges c USING (building_id, period)
    LEFT JOIN import_units USING (building_id, unit_id)
    WHERE period IN (SELECT period FROM named_runs)
    GROUP BY building_id, period, total
)
SELECT building_id, period, costs, billed, (costs - billed)::DECIMAL(18, 2) AS residue, share_gap,
    (costs - billed - share_gap)::DECIMAL(18, 2) AS rounding_gap
FROM sums
