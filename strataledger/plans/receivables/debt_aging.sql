WITH charges AS (
    SELECT unit_id, s.building_id, s.period, outstanding,
        datediff('month', b.period, s.period) AS age,
        greatest(ordinary + extra + interest, 0) AS charge
    FROM latest_settlements s JOIN billing_rollforward b USING (unit_id)
    WHERE outstanding > 0
), spread AS (
    SELECT *, greatest(0, least(charge,
        outstanding + charge - sum(charge) OVER (PARTITION BY unit_id ORDER BY age))) AS taken
    FROM charges
)
SELECT unit_id, building_id, period, outstanding,
    sum(if(age = 0, taken, 0))::DECIMAL(18, 2) AS age_0,
    sum(if(age BETWEEN 1 AND 2, taken, 0))::DECIMAL(18, 2) AS age_1_2,
    sum(if(age BETWEEN 3 AND 5, taken, 0))::DECIMAL(18, 2) AS age_3_5,
    sum(if(age BETWEEN 6 AND 11, taken, 0))::DECIMAL(18, 2) AS age_6_11,
    (outstanding - sum(if(age < 12, taken, 0)))::DECIMAL(18, 2) AS age_12_up
FROM spread
GROUP BY unit_id, building_id, period, outstanding
