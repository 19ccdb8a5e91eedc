-- Each pair of one unit's bills in consecutive months.
SELECT b.building_id, b.period, a.status AS from_status, b.status AS to_status, b.outstanding
FROM bill_settlement a
JOIN bill_settlement b ON b.unit_id = a.unit_id AND b.period = a.period + INTERVAL 1 MONTH
