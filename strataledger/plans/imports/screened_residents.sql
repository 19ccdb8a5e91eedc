-- Every line of the resident file, typed and with its letters repaired.
WITH trimmed AS (
    SELECT line_no, received_at, nullif(trim(COLUMNS(* EXCLUDE (line_no, received_at)), ' '), '')
    FROM resident_file
)
SELECT line_no, received_at, phone,
    translate(COLUMNS('first_name|last_name|email'), '‚¥¡', 'éñí'),
    try_cast(regexp_extract(dni, '^[+-]?[0-9]{1,18}$') AS BIGINT) AS dni,
    if(regexp_full_match(left(account_no, 22), '[0-9]+'), left(account_no, 22), NULL) AS account_no,
    if(regexp_full_match(is_tenant, '[+]?0{0,17}1'), 'inquilino', 'propietario') AS role
FROM trimmed
