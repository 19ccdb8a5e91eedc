-- The built-in distance counts bytes, so names are compared by cutting out one character.
WITH named AS (
    SELECT building_name FROM unit_file
    UNION ALL SELECT building_name FROM account_file
    UNION ALL SELECT building_name FROM cost_file
    UNION ALL SELECT building_name FROM supplier_sheet
    UNION ALL SELECT building_name FROM extra_costs
), strays AS (
    SELECT lower(trim(building_name, ' ')) AS name, count(*) AS lines
    FROM named ANTI JOIN building_names ON name_key = lower(trim(building_name, ' '))
    WHERE trim(building_name, ' ') <> ''
    GROUP BY 1
), stray_cuts AS (
    SELECT name, kept, left(name, kept) || name[kept + 2:] AS rest
    FROM (SELECT name, unnest(range(length(name))) AS kept FROM strays)
), known_cuts AS (
    SELECT *, left(name_key, kept) || name_key[kept + 2:] AS rest
    FROM (SELECT *, unnest(range(length(name_key))) AS kept FROM building_names)
), near AS (
    SELECT name, building_id FROM stray_cuts JOIN known_cuts USING (kept, rest)
    UNION SELECT name, building_id FROM stray_cuts JOIN building_names ON name_key = rest
    UNION SELECT name, building_id FROM strays JOIN known_cuts ON rest = name
)
SELECT name AS unknown_name, lines, count(building_id) AS candidates,
    min(building_id) AS suggested_building_id
FROM strays LEFT JOIN near USING (name)
GROUP BY name, lines
