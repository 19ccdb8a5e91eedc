WITH billed AS (
    SELECT building_id, period, count(*) AS bills, count(*) FILTER (outstanding > 0) AS open_bills,
        sum(greatest(total, 0))::DECIMAL(18, 2) AS due,
        sum(greatest(least(paid, total), 0))::DECIMAL(18, 2) AS collected
    FROM bill_settlement
    GROUP BY building_id, period
)
SELECT building_id, period, bills, open_bills, due, collected,
    collected::DOUBLE / nullif(due, 0)::DOUBLE AS collection_rate,
    coalesce(sum(if(paid_on > first_due, 0, amount)), 0)::DECIMAL(23, 3) AS paid_in_time,
    sum(if(paid_on > first_due, amount, 0))::DECIMAL(23, 3) AS paid_late
FROM billed
JOIN billing_calendar USING (period)
LEFT JOIN match_payments USING (building_id, period)
GROUP BY building_id, period, bills, open_bills, due, collected
