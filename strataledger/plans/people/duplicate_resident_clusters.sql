WITH RECURSIVE alike AS (
    SELECT a.person_id, b.person_id AS other
    FROM import_residents a JOIN import_residents b USING (first_name, last_name)
    WHERE a.person_id <> b.person_id AND (a.email = b.email OR a.phone = b.phone)
), reached AS (
    SELECT person_id, person_id AS origin FROM alike
    UNION
    SELECT other, origin FROM reached JOIN alike USING (person_id)
)
SELECT person_id, dni, min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached JOIN import_residents USING (person_id)
GROUP BY person_id, dni
