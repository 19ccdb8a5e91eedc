WITH received AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_on FROM screened_payments
)
SELECT received_on, count(*) AS lines, count(fault) AS invalid_lines,
    count(*) FILTER (fault IS NULL AND paid_on IS NULL) AS undated_lines,
    count(*) FILTER (fault IS NULL AND received_on - paid_on > 3) AS late_lines,
    (max(received_on - paid_on) FILTER (fault IS NULL))::INT AS max_delay_days,
    100 * count(fault) > count(*) AS alert
FROM received
GROUP BY received_on
