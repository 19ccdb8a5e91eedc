WITH balances AS (
    SELECT building_id, person_id, count(*) AS units,
        sum(greatest(outstanding, 0))::DECIMAL(18, 2) AS owed,
        sum(greatest(-outstanding, 0))::DECIMAL(18, 2) AS credit
    FROM latest_settlements JOIN link_residents_units USING (unit_id)
    WHERE role = 'propietario'
    GROUP BY building_id, person_id
)
SELECT *, (row_number() OVER (PARTITION BY building_id ORDER BY owed DESC, person_id))::INT AS place
FROM balances
