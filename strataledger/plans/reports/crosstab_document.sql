WITH months AS (
    SELECT building_id, period,
        '<Mes nombre="' || month_key || '"><TipoCambioVenta>' || rate
        || '</TipoCambioVenta><Departamentos>'
        || string_agg('<Departamento nombre="' || door || '"><Monto><ARS>' || ars || '</ARS><USD>'
            || usd || '</USD></Monto></Departamento>', '' ORDER BY door)
        || '</Departamentos></Mes>' AS element
    FROM crosstab_fx JOIN month_names ON month_no = month(period)
    GROUP BY building_id, period, month_key, rate
)
SELECT building_id, year(period)::INT AS report_year,
    '<ReportePagos>' || string_agg(element, '' ORDER BY period) || '</ReportePagos>' AS document
FROM months
GROUP BY 1, 2
