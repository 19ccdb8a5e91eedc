WITH RECURSIVE chances AS (
    SELECT building_id, from_status AS status, to_status,
        count(*) / sum(count(*)) OVER (PARTITION BY building_id, from_status) AS chance
    FROM status_moves
    GROUP BY building_id, from_status, to_status
), latest AS (
    SELECT * FROM bill_settlement QUALIFY period = max(period) OVER (PARTITION BY building_id)
), expected AS (
    SELECT building_id, period, 0 AS months_ahead, status, count(*)::DOUBLE AS units
    FROM latest
    GROUP BY building_id, period, status
    UNION ALL
    SELECT building_id, period, months_ahead + 1, coalesce(to_status, status),
        sum(units * coalesce(chance, 1))
    FROM expected LEFT JOIN chances USING (building_id, status)
    WHERE months_ahead < 12
    GROUP BY 1, 2, 3, 4
)
SELECT building_id, months_ahead, (period + to_months(months_ahead))::DATE AS period,
    sum(if(status = 'unpaid', units, 0)) AS expected_unpaid,
    sum(if(status = 'partial', units, 0)) AS expected_partial,
    sum(if(status IN ('unpaid', 'partial'), 0, units)) AS expected_other
FROM expected
WHERE months_ahead > 0
GROUP BY 1, 2, 3
