-- The seven amounts of each report that opened a period, as written and as read.
WITH written AS (
    SELECT building_id, period, unnest([1, 2, 3, 4, 5, 6, 7]) AS slot,
        trim(unnest([bank_fees, cleaning, administration, insurance, general_costs, water,
            electricity]), ' ') AS raw_amount
    FROM screened_costs
    WHERE reason IS NULL
), pointed AS (
    SELECT *, if(regexp_full_match(raw_amount, '.*,[^.]*'), translate(raw_amount, ',.', '.'),
        translate(raw_amount, ',', '')) AS number
    FROM written
)
SELECT building_id, period, slot, raw_amount,
    CASE WHEN regexp_full_match(number, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
        THEN try_cast(number AS DECIMAL(12, 2)) END AS amount
FROM pointed
