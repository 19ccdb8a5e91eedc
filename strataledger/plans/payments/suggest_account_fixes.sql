-- Every account that one other digit would give is spelt out and looked up.
WITH places AS (
    SELECT *, unnest(range(length(account_no))) AS kept FROM unidentified_accounts
), variants AS (
    SELECT *, left(account_no, kept) || unnest(range(10)) || account_no[kept + 2:] AS spelling
    FROM places
)
SELECT v.account_no, spelling AS suggested_account, min(unit_id) AS unit_id, payments, amount
FROM variants v JOIN import_unit_accounts u ON u.account_no = spelling
GROUP BY v.account_no, spelling, payments, amount
