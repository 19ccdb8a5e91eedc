WITH counted AS (
    SELECT u.building_id, date_trunc('month', p.paid_on)::DATE AS period, p.amount, CASE
        WHEN NOT active THEN 'closed'
        WHEN m.unit_id = u.unit_id THEN 'credited'
        ELSE 'uncredited' END AS fate
    FROM import_payments p
    JOIN match_payments m USING (payment_id)
    JOIN import_unit_accounts a USING (account_no)
    JOIN import_units u ON u.unit_id = a.unit_id
)
SELECT building_id, period, coalesce(sum(amount), 0)::DECIMAL(23, 3) AS income,
    sum(if(fate = 'closed', amount, 0))::DECIMAL(23, 3) AS closed_units,
    sum(if(fate = 'credited', amount, 0))::DECIMAL(23, 3) AS credited,
    sum(if(fate = 'uncredited', amount, 0))::DECIMAL(23, 3) AS uncredited
FROM rollup_costs LEFT JOIN counted USING (building_id, period)
GROUP BY building_id, period
