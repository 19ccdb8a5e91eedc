SELECT *, CASE
    WHEN raw_amount <> '' AND amount IS NULL THEN 'unreadable'
    WHEN amount < 0 THEN 'negative'
    WHEN regexp_full_match(raw_amount, '[0-9]{1,3}[.,][0-9]{3}') THEN 'ambiguous'
END AS finding
FROM cost_amounts
WHERE finding IS NOT NULL
