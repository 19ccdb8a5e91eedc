SELECT period, from_status, to_status, count(*) AS units,
    sum(outstanding)::DECIMAL(18, 2) AS outstanding,
    count(*) / sum(count(*)) OVER (PARTITION BY period, from_status) AS share
FROM status_moves
GROUP BY period, from_status, to_status
