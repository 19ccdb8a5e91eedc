SELECT unit_id, period, a.total AS total_at_close, b.total AS total_now,
    a.interest AS interest_at_close, b.interest AS interest_now,
    (b.total - a.total)::DECIMAL(18, 2) AS difference
FROM bills_then_and_now a JOIN bills_then_and_now b USING (unit_id, period)
WHERE a.seen = 'then' AND b.seen = 'now' AND period <= DATE '2025-07-01' AND a.total <> b.total
