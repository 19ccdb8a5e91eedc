-- Each billing run with its period, which is null if the run names none.
SELECT run_id, first_due, second_due,
    make_date(if(period_year BETWEEN 1900 AND 2999, period_year, NULL), month_no, 1) AS period
FROM billing_runs LEFT JOIN month_names ON month_key = lower(trim(month_name, ' '))
