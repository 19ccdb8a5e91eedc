SELECT line_no AS person_id, dni,
    list_aggregate([upper(w[1]) || lower(w[2:]) FOR w IN split(first_name, ' ')], 'string_agg', ' ')
        AS first_name,
    list_aggregate([upper(w[1]) || lower(w[2:]) FOR w IN split(last_name, ' ')], 'string_agg', ' ')
        AS last_name,
    lower(replace(replace(replace(email, ' ', '_'), '__', '_'), '_@', '@')) AS email,
    phone, account_no
FROM screened_residents
WHERE dni IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dni ORDER BY received_at, line_no) = 1
