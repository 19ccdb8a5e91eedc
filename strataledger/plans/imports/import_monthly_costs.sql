SELECT building_id, period, slot,
    ['bancario', 'limpieza', 'administracion', 'seguros', 'generales', 'servicios publicos',
        'servicios publicos'][slot] AS cost_type,
    CASE slot WHEN 6 THEN 'agua' WHEN 7 THEN 'luz' ELSE '' END AS subtype,
    '-' AS company, amount
FROM cost_amounts
WHERE amount > 0
