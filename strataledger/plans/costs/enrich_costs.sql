WITH supplied AS (
    SELECT c.*, s.supplier_id, s.company AS written, instr(s.company, ' - ') AS cut
    FROM import_monthly_costs c
    LEFT JOIN import_suppliers s
        ON s.building_id = c.building_id AND contains(lower(s.cost_type), c.cost_type)
    QUALIFY row_number() OVER (
        PARTITION BY c.building_id, period, slot
        ORDER BY length(s.cost_type) DESC, s.company NULLS LAST, s.supplier_id) = 1
)
SELECT building_id, period, slot, cost_type,
    if(cut > 0, trim(written[cut + 3:], ' '), coalesce(
        MAP {'administracion': 'Honorarios', 'limpieza': 'Servicio General',
            'generales': 'Varios'}[cost_type], subtype)) AS subtype,
    left(coalesce(trim(split_part(written, ' - ', 1), ' '), '-'), 40) AS company,
    supplier_id, amount
FROM supplied
