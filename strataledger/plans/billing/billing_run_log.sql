WITH tried AS (
    SELECT building_id, unnest((SELECT list(run_id) FROM named_runs)) AS run_id,
        (SELECT count(*) FROM import_units u WHERE u.active AND u.building_id = b.building_id)
            AS units
    FROM import_buildings b
    WHERE active
), judged AS (
    SELECT run_id, building_id, period, units, CASE
        WHEN period IS NULL THEN 'bad_period'
        WHEN line_no IS NULL THEN 'no_period'
        WHEN units > 0 AND run_id > min(run_id) OVER (PARTITION BY period) THEN 'already_billed'
        ELSE 'billed' END AS outcome
    FROM tried
    JOIN named_runs USING (run_id)
    LEFT JOIN (SELECT * FROM screened_costs WHERE reason IS NULL) USING (building_id, period)
)
SELECT run_id, building_id, period, outcome, if(outcome = 'billed', units, 0) AS bills_issued, (
    SELECT count(*) FROM match_payments m
    WHERE outcome = 'billed' AND m.building_id = j.building_id AND m.period = j.period
) AS payments_matched
FROM judged j
