WITH addresses AS (
    SELECT unit_id, list(DISTINCT email ORDER BY email) AS recipients
    FROM link_residents_units JOIN import_residents USING (person_id)
    WHERE email IS NOT NULL
    GROUP BY unit_id
), listed AS (
    SELECT building_id, period,
        list(struct_pack(cost_type, subtype, company, amount) ORDER BY slot) AS cost_lines
    FROM enrich_costs
    GROUP BY building_id, period
)
SELECT unit_id, building_id, period, first_due, debt, total,
    coalesce(recipients, []) AS recipients, coalesce(cost_lines, []) AS cost_lines
FROM billing_rollforward
LEFT JOIN addresses USING (unit_id)
LEFT JOIN listed USING (building_id, period)
QUALIFY period = max(period) OVER (PARTITION BY unit_id)
