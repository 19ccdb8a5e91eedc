WITH shared AS (
    SELECT account_no, count(*) AS units, count(DISTINCT building_id) AS buildings
    FROM import_unit_accounts
    WHERE account_no IS NOT NULL
    GROUP BY account_no
    HAVING count(*) > 1
), counted AS (
    SELECT payment_id, p.account_no, amount, count(s.period) AS in_statement,
        count(*) FILTER (door IN ('A', 'B', 'C', 'D', 'E')) AS in_crosstab
    FROM import_payments p
    JOIN import_unit_accounts a ON a.account_no = p.account_no AND paid_on IS NOT NULL
    JOIN import_units u ON u.unit_id = a.unit_id
    LEFT JOIN financial_statement s
        ON s.building_id = u.building_id AND s.period = date_trunc('month', paid_on)
    GROUP BY ALL
)
SELECT account_no, units, buildings, count(payment_id) AS payments,
    coalesce(sum(amount), 0)::DECIMAL(23, 3) AS amount,
    coalesce(sum(amount * greatest(in_statement - 1, 0)), 0)::DECIMAL(23, 3) AS statement_excess,
    coalesce(sum(amount * greatest(in_crosstab - 1, 0)), 0)::DECIMAL(23, 3) AS crosstab_excess
FROM shared LEFT JOIN counted USING (account_no)
GROUP BY account_no, units, buildings
