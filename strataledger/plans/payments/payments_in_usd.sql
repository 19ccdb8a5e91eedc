-- Division of decimals is inexact here, so dollars are first cut to whole thousandths.
WITH in_force AS (
    SELECT paid_on, quote_id, rate
    FROM (SELECT DISTINCT paid_on FROM import_payments)
    JOIN import_fx_quotes ON rate > 0 AND make_timestamp(epoch_us(fetched_at))::DATE <= paid_on
    QUALIFY row_number() OVER (PARTITION BY paid_on ORDER BY fetched_at DESC, quote_id DESC) = 1
)
SELECT payment_id, paid_on, amount, quote_id, rate,
    round(((amount::DECIMAL(28, 3) * 100000)::HUGEINT // (rate * 100)::HUGEINT)::DECIMAL(30, 0)
        * 0.001, 2)::DECIMAL(18, 2) AS usd
FROM import_payments LEFT JOIN in_force USING (paid_on)
