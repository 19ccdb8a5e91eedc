SELECT (row_number() OVER (ORDER BY sum(total) DESC, period))::INT AS place, period,
    month_key AS month_name, count(*) AS buildings, sum(total)::DECIMAL(18, 2) AS total
FROM rollup_costs JOIN month_names ON month_no = month(period)
GROUP BY period, month_key
QUALIFY place <= 5
