SELECT building_id, period, month_key AS month_name,
    sum(if(door = 'A', amount, 0))::DECIMAL(23, 3) AS door_a,
    sum(if(door = 'B', amount, 0))::DECIMAL(23, 3) AS door_b,
    sum(if(door = 'C', amount, 0))::DECIMAL(23, 3) AS door_c,
    sum(if(door = 'D', amount, 0))::DECIMAL(23, 3) AS door_d,
    sum(if(door = 'E', amount, 0))::DECIMAL(23, 3) AS door_e
FROM unit_income JOIN month_names ON month_no = month(period)
GROUP BY building_id, period, month_key
