SELECT unit_id, period, building_id, issued_on, first_due, second_due, previous_balance, received,
    (previous_balance - received)::DECIMAL(18, 2) AS debt, interest, ordinary, extra, total
FROM bills_then_and_now
WHERE seen = 'now'
