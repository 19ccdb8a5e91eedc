SELECT unit_id, period, building_id, lead(period) OVER in_turn AS resumed_period,
    (datediff('month', period, lead(period) OVER in_turn) - 1)::INT AS months_missing,
    outstanding AS dropped
FROM bill_settlement
WINDOW in_turn AS (PARTITION BY unit_id ORDER BY period)
QUALIFY months_missing > 0 AND outstanding <> 0
