-- The settlement of each unit's latest bill.
SELECT * FROM bill_settlement QUALIFY period = max(period) OVER (PARTITION BY unit_id)
