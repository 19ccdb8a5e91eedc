WITH carried AS (
    SELECT u.unit_id, c.period, u.building_id, c.issued_on, c.first_due, c.second_due,
        coalesce(s.total, 0) AS previous_balance, coalesce(s.paid, 0) AS received,
        coalesce(s.outstanding, 0) AS debt,
        round(greatest(s.outstanding, 0)::DECIMAL(28, 2) * CASE
            WHEN c.issued_on > d.second_due THEN 0.05
            WHEN c.issued_on > d.first_due THEN 0.02
            ELSE 0.00 END, 2)::DECIMAL(18, 2) AS interest,
        coalesce(n.ordinary, 0) AS ordinary, coalesce(n.extra, 0) AS extra
    FROM import_units u
    JOIN import_buildings b ON b.building_id = u.building_id AND b.active AND u.active
    JOIN billing_calendar c ON c.period = DATE '2026-01-01'
    LEFT JOIN unit_charges n ON n.unit_id = u.unit_id AND n.period = c.period
    LEFT JOIN bill_settlement s ON s.unit_id = u.unit_id AND s.period = DATE '2025-12-01'
    LEFT JOIN billing_calendar d ON d.period = s.period
)
SELECT *, (ordinary + extra + debt + interest)::DECIMAL(18, 2) AS total FROM carried
