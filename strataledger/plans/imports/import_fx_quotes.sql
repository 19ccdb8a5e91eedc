WITH answers AS (
    SELECT quote_id, fetched_at, json_extract(if(json_valid(body), body, NULL), '$.venta') AS value
    FROM fx_quotes
)
SELECT quote_id, fetched_at,
    greatest(CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(value::VARCHAR AS DECIMAL(18, 2)) END, 0)::DECIMAL(18, 2) AS rate,
    row_number() OVER (ORDER BY fetched_at DESC, quote_id DESC) = 1 AS is_current
FROM answers
