-- Every line of the building sheet, typed, with the reason for refusing it.
WITH trimmed AS (
    SELECT line_no, closed_on,
        trim(regexp_replace(trim(building_label, ' '), '^consorcio ', '', 'i'), ' ') AS number,
        nullif(trim(COLUMNS('building_name|address|unit_count|total_m2'), ' '), '')
    FROM building_sheet
), typed AS (
    SELECT line_no, building_name, address, closed_on IS NULL AS active,
        try_cast(regexp_extract(number, '^[+-]?[0-9]{1,18}$') AS BIGINT) AS building_id,
        try_cast(regexp_extract(unit_count, '^[+-]?[0-9]{1,18}$') AS BIGINT) AS unit_count,
        try_cast(regexp_extract(total_m2, '^[+-]?[0-9]{1,18}$') AS BIGINT) AS total_m2
    FROM trimmed
)
SELECT *, CASE
    WHEN building_id IS NULL THEN 'bad_id'
    WHEN building_name IS NULL OR address IS NULL THEN 'missing_text'
    WHEN coalesce(unit_count, 0) <= 0 OR coalesce(total_m2, 0) <= 0 THEN 'bad_count'
END AS reason
FROM typed
