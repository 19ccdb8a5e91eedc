WITH RECURSIVE owned AS (
    SELECT person_id, unit_id, building_id
    FROM link_residents_units JOIN import_units USING (unit_id)
    WHERE role = 'propietario'
), partners AS (
    SELECT DISTINCT a.person_id, b.person_id AS partner FROM owned a JOIN owned b USING (unit_id)
), reached AS (
    SELECT person_id, person_id AS origin FROM partners
    GROUP BY person_id HAVING min(partner) = person_id
    UNION
    SELECT partner, origin FROM reached JOIN partners USING (person_id)
), members AS (
    SELECT person_id, min(origin) AS group_id FROM reached GROUP BY person_id
), sizes AS (
    SELECT group_id, count(DISTINCT person_id) AS group_owners,
        count(DISTINCT unit_id) AS group_units, count(DISTINCT building_id) AS group_buildings
    FROM members JOIN owned USING (person_id)
    GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
