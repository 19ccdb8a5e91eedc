WITH entries AS (
    SELECT *, 'Ingreso' AS tag FROM top_income_months
    UNION ALL SELECT *, 'Gasto' FROM top_expense_months
), converted AS (
    SELECT *, coalesce(round(((total::DECIMAL(28, 2) * 100000)::HUGEINT
        // (SELECT nullif(rate * 100, 0)::HUGEINT FROM current_rate))::DECIMAL(30, 0)
        * 0.001, 2), 0)::DECIMAL(18, 2) AS usd
    FROM entries
), lists AS (
    SELECT building_id, tag, '<Top5' || tag || 's>' || string_agg(
        '<' || tag || '><Mes anio="' || year(period) || '" nombre="' || month_name
        || '"><Monto><ARS>' || total || '</ARS><USD>' || usd || '</USD></Monto></Mes></'
        || tag || '>', '' ORDER BY place) || '</Top5' || tag || 's>' AS element
    FROM converted
    GROUP BY building_id, tag
)
SELECT building_id,
    '<Resultados><ReporteEconomico><TipoCambioVenta>' || (SELECT rate FROM current_rate)
    || '</TipoCambioVenta>' || string_agg(element, '' ORDER BY tag DESC)
    || '</ReporteEconomico></Resultados>' AS document
FROM lists
GROUP BY building_id
