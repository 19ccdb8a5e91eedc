-- All bills twice: with every payment, and with those received before 1 July 2025.
WITH RECURSIVE receipts AS (
    SELECT unit_id, period, round(sum(m.amount), 2) AS paid_now,
        round(sum(m.amount) FILTER (received_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'), 2)
            AS paid_then
    FROM match_payments m JOIN import_payments USING (payment_id)
    GROUP BY unit_id, period
), months AS (
    SELECT *, (period + INTERVAL 1 MONTH)::DATE AS next_period,
        unnest(['now', 'then']) AS seen,
        coalesce(unnest([paid_now, paid_then]), 0)::DECIMAL(18, 2) AS paid
    FROM unit_charges
    JOIN billing_calendar USING (period)
    LEFT JOIN receipts USING (unit_id, period)
), bills AS (
    SELECT m.*, 0::DECIMAL(18, 2) AS previous_balance, 0::DECIMAL(18, 2) AS received,
        0::DECIMAL(18, 2) AS interest, (m.ordinary + m.extra)::DECIMAL(18, 2) AS total
    FROM months m ANTI JOIN months b ON b.unit_id = m.unit_id AND b.next_period = m.period
    UNION ALL
    SELECT *, ordinary + extra + previous_balance - received + interest
    FROM (
        SELECT m.*, b.total AS previous_balance, b.paid AS received,
            round(greatest(b.total - b.paid, 0)::DECIMAL(28, 2) * CASE
                WHEN m.issued_on > b.second_due THEN 0.05
                WHEN m.issued_on > b.first_due THEN 0.02
                ELSE 0.00 END, 2) AS interest
        FROM bills b
        JOIN months m ON m.unit_id = b.unit_id AND m.period = b.next_period AND m.seen = b.seen
    )
)
SELECT * FROM bills
