-- Every line of the account file, typed, once for each unit at its place.
WITH typed AS (
    SELECT line_no, received_at, building_id,
        CASE WHEN regexp_full_match(left(trim(account_no, ' '), 22), '[0-9]+')
            THEN left(trim(account_no, ' '), 22) END AS account_no,
        lower(trim(floor_code, ' ')) AS floor_key, lower(trim(door, ' ')) AS door_key
    FROM account_file LEFT JOIN building_names ON name_key = lower(trim(building_name, ' '))
)
SELECT line_no, received_at, account_no, unit_id, CASE
    WHEN account_no IS NULL THEN 'bad_account'
    WHEN typed.building_id IS NULL THEN 'unknown_building'
    WHEN unit_id IS NULL THEN 'unknown_unit'
END AS reason
FROM typed LEFT JOIN import_units u
    ON u.building_id = typed.building_id
    AND lower(floor_code) = floor_key AND lower(door) = door_key
