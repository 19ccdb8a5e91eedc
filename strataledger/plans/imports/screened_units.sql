-- Every line of the unit file, typed, with the reason for refusing it.
WITH trimmed AS (
    SELECT line_no, closed_on, nullif(trim(COLUMNS(* EXCLUDE (line_no, closed_on)), ' '), '')
    FROM unit_file
), typed AS (
    SELECT line_no, building_id, upper(floor_code) AS floor_code, upper(door) AS door,
        try_cast(regexp_extract(unit_no, '^[+-]?[0-9]{1,18}$') AS BIGINT) AS unit_no,
        try_cast(regexp_extract(unit_m2, '^[+-]?[0-9]{1,18}$') AS BIGINT) AS unit_m2,
        try_cast(regexp_extract(parking_m2, '^[+-]?[0-9]{1,18}$') AS BIGINT) AS parking_m2,
        try_cast(regexp_extract(storage_m2, '^[+-]?[0-9]{1,18}$') AS BIGINT) AS storage_m2,
        CASE WHEN regexp_full_match(coefficient, '[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)')
            THEN try_cast(replace(coefficient, ',', '.') AS DECIMAL(5, 2)) END AS coefficient,
        has_parking, has_storage, closed_on IS NULL AS active
    FROM trimmed LEFT JOIN building_names ON name_key = lower(building_name)
)
SELECT *, CASE
    WHEN building_id IS NULL THEN 'unknown_building'
    WHEN unit_no IS NULL THEN 'bad_id'
    WHEN row_number() OVER (PARTITION BY building_id, unit_no ORDER BY line_no) > 1 THEN 'repeat'
END AS reason
FROM typed
