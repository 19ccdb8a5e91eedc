-- Every object of the cost file with its building, its period and the reason for refusing it.
WITH typed AS (
    SELECT *, make_date(if(period_year BETWEEN 1900 AND 2999, period_year, NULL), month_no, 1)
        AS period
    FROM cost_file
    LEFT JOIN building_names ON name_key = lower(trim(building_name, ' '))
    LEFT JOIN month_names ON month_key = lower(trim(month_name, ' '))
)
SELECT *, CASE
    WHEN building_id IS NULL THEN 'unknown_building'
    WHEN NOT building_active THEN 'closed_building'
    WHEN period IS NULL THEN 'bad_period'
    WHEN row_number() OVER copies > 1 THEN 'repeat'
END AS reason
FROM typed
WINDOW copies AS (PARTITION BY building_id, period ORDER BY received_at, line_no)
