SELECT unit_id, account_no, received_at, line_no,
    count(*) OVER (PARTITION BY unit_id) AS rows_applied
FROM screened_accounts
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY received_at DESC, line_no DESC) = 1
