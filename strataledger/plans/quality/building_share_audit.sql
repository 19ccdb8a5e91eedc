WITH sums AS (
    SELECT building_id, count(unit_id) AS units, count(unit_id) - unit_count AS units_gap,
        try_cast(coalesce(sum(unit_m2), 0) - total_m2 AS BIGINT) AS m2_gap,
        coalesce(sum(coefficient) FILTER (u.active), 0)::DECIMAL(18, 2) AS coefficient_sum,
        count(*) FILTER (u.active AND coefficient IS NULL) AS missing_coefficients,
        count(*) FILTER (u.active) AS active_units
    FROM import_buildings LEFT JOIN import_units u USING (building_id)
    GROUP BY building_id, unit_count, total_m2
)
SELECT * EXCLUDE (active_units), abs(coefficient_sum - 100) <= 0.005 * active_units AS shares_ok
FROM sums
