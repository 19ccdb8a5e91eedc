WITH marked AS (
    SELECT *, period = max(period) OVER (PARTITION BY unit_id) AS is_latest,
        if(lag(debt) OVER in_turn > 0 AND lag(period) OVER in_turn = period - INTERVAL 1 MONTH,
            NULL, period) AS fresh_start
    FROM billing_rollforward
    WINDOW in_turn AS (PARTITION BY unit_id ORDER BY period)
), streaks AS (
    SELECT *, max(fresh_start) OVER (PARTITION BY unit_id ORDER BY period) AS first_period
    FROM marked
    WHERE debt > 0
)
SELECT unit_id, first_period, building_id, max(period) AS last_period, count(*)::INT AS months,
    max(debt) AS peak_debt, sum(interest)::DECIMAL(18, 2) AS interest, bool_or(is_latest) AS ongoing
FROM streaks
GROUP BY unit_id, first_period, building_id
HAVING count(*) >= 3
