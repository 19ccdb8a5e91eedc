-- Every line of the bank's files, typed, with the reason for refusing it.
WITH trimmed AS (
    SELECT line_no, received_at, trim(payment_id, ' ') AS id, trim(paid_on, ' ') AS day,
        left(trim(account_no, ' '), 22) AS account,
        replace(trim(regexp_replace(amount, '[$.]', '', 'g'), ' '), ',', '.') AS number
    FROM payment_file
), typed AS (
    SELECT line_no, received_at,
        try_cast(regexp_extract(id, '^[+-]?[0-9]{1,18}$') AS BIGINT) AS payment_id,
        CASE WHEN regexp_full_match(day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND right(day, 4) >= '1900'
            THEN try_strptime(day, '%d/%m/%Y')::DATE END AS paid_on,
        if(regexp_full_match(account, '[0-9]+'), account, NULL) AS account_no,
        CASE WHEN regexp_full_match(number, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN try_cast(number AS DECIMAL(13, 3)) END AS amount
    FROM trimmed
), checked AS (
    SELECT *, CASE
        WHEN payment_id IS NULL THEN 'bad_id'
        WHEN account_no IS NULL THEN 'bad_account'
        WHEN amount IS NULL THEN 'bad_amount'
    END AS fault
    FROM typed
)
SELECT *, coalesce(fault, if(row_number() OVER copies > 1, 'repeat', NULL)) AS reason
FROM checked
WINDOW copies AS (PARTITION BY payment_id, fault ORDER BY received_at, line_no)
