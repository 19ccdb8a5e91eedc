SELECT unit_id, period, total, outstanding,
    (SELECT sum(interest) FROM billing_rollforward b WHERE b.unit_id = s.unit_id)::DECIMAL(18, 2)
        AS interest_to_date,
    (SELECT count(*) FROM match_payments m WHERE m.unit_id = s.unit_id) AS payments
FROM latest_settlements s
