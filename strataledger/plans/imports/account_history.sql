WITH delivered AS (
    SELECT * FROM screened_accounts
    WHERE reason IS NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY unit_id, received_at)
), changes AS (
    SELECT * FROM delivered
    QUALIFY account_no <> lag(account_no, 1, '') OVER (PARTITION BY unit_id ORDER BY received_at)
)
SELECT unit_id, (row_number() OVER in_time)::INT AS version, account_no,
    received_at AS valid_from, lead(received_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY unit_id ORDER BY received_at)
