WITH months AS (
    SELECT building_id, period, total, coalesce(sum(amount), 0) AS earned
    FROM rollup_costs LEFT JOIN unit_income USING (building_id, period)
    GROUP BY building_id, period, total
), balances AS (
    SELECT *, sum(earned - total) OVER (PARTITION BY building_id ORDER BY period) AS balance
    FROM months
)
SELECT building_id, period,
    round(lag(balance, 1, 0) OVER (PARTITION BY building_id ORDER BY period), 2)::DECIMAL(18, 2)
        AS opening_balance,
    round(earned, 2)::DECIMAL(18, 2) AS income, 0::DECIMAL(18, 2) AS overdue_income,
    total AS expenses, round(balance, 2)::DECIMAL(18, 2) AS closing_balance
FROM balances
