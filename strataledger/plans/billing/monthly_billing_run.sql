SELECT *, (
    SELECT count(*) FROM match_payments m WHERE m.unit_id = b.unit_id AND m.period = b.period
) AS payments_matched
FROM billing_rollforward b
WHERE period = DATE '2025-06-01'
