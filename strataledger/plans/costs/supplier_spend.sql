WITH spent AS (
    SELECT building_id, period, company, amount FROM enrich_costs
    UNION ALL SELECT building_id, period, company, amount FROM post_extra_costs
), yearly AS (
    SELECT year(period)::INT AS cost_year, lower(company) AS company,
        count(DISTINCT building_id) AS buildings, count(*) AS lines,
        sum(amount)::DECIMAL(18, 2) AS amount
    FROM spent
    WHERE company <> '-'
    GROUP BY 1, 2
)
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY cost_year), 0) AS share,
    (rank() OVER (PARTITION BY cost_year ORDER BY amount DESC))::INT AS spend_rank
FROM yearly
