SELECT building_id, company, description, count(*) AS postings,
    sum(amount)::DECIMAL(18, 2) AS posted_amount,
    max(instalment_no) AS last_instalment,
    count(*) - count(DISTINCT instalment_no) AS repeated,
    max(instalment_no) - count(DISTINCT instalment_no) AS skipped,
    CASE WHEN max(instalment_count) IS NOT NULL
        THEN greatest(max(instalment_count)::BIGINT - max(instalment_no), 0) END AS remaining,
    min(period) AS first_period, max(period) AS last_period
FROM post_extra_costs
WHERE company IS NOT NULL AND description IS NOT NULL AND instalment_no >= 1
GROUP BY building_id, company, description
