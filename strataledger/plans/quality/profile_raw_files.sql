WITH cells AS (
    SELECT 'building_sheet' AS source, column_name, value FROM building_sheet
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no, closed_on))))
    UNION ALL SELECT 'unit_file', column_name, value FROM unit_file
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no, closed_on))))
    UNION ALL SELECT 'account_file', column_name, value FROM account_file
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no, received_at))))
    UNION ALL SELECT 'resident_file', column_name, value FROM resident_file
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no, received_at))))
    UNION ALL SELECT 'payment_file', column_name, value FROM payment_file
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no, received_at))))
    UNION ALL SELECT 'cost_file', column_name, value FROM cost_file
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (line_no, received_at, period_year))))
    UNION ALL SELECT 'supplier_sheet', column_name, value FROM supplier_sheet
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
)
SELECT source, column_name, count(*) AS row_count, count(*) - count(value) AS nulls,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blanks,
    count(*) FILTER (trim(value, ' ') NOT IN ('', value)) AS padded,
    count(*) FILTER (regexp_matches(value, '[^[:ascii:]]')) AS non_ascii,
    count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length
FROM cells
GROUP BY source, column_name
