-- Each holiday can put a date off by at most three days, which bounds the search.
WITH starts AS (
    SELECT DISTINCT unnest([period, first_due, second_due]) AS start FROM named_runs
), days AS (
    SELECT start, start + unnest(range((SELECT 3 * count(*) + 10 FROM holidays)))::INT AS day
    FROM starts
), open_days AS (
    SELECT start, list(day ORDER BY day) AS days
    FROM days ANTI JOIN holidays ON holiday_on = day
    WHERE isodow(day) < 6
    GROUP BY start
)
SELECT period, run_id, issue.days[5] AS issued_on, early.days[1] AS first_due,
    late.days[1] AS second_due
FROM named_runs r
JOIN open_days issue ON issue.start = r.period
LEFT JOIN open_days early ON early.start = r.first_due
LEFT JOIN open_days late ON late.start = r.second_due
QUALIFY row_number() OVER (PARTITION BY period ORDER BY run_id) = 1
