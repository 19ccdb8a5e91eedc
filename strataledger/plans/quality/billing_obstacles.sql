WITH in_use AS (
    SELECT unit_id, building_id, coefficient, account_no
    FROM import_units u
    JOIN import_unit_accounts USING (unit_id, building_id)
    JOIN import_buildings b USING (building_id)
    WHERE u.active AND b.active
), residents AS (
    SELECT unit_id, role, email FROM link_residents_units JOIN import_residents USING (person_id)
)
SELECT unit_id, 'no_share' AS obstacle, building_id FROM in_use WHERE coalesce(coefficient, 0) <= 0
UNION ALL
SELECT unit_id, 'no_account', building_id FROM in_use WHERE account_no IS NULL
UNION ALL
SELECT unit_id, 'account_of_lower_unit', building_id FROM in_use u
WHERE EXISTS (SELECT 1 FROM in_use o WHERE o.account_no = u.account_no AND o.unit_id < u.unit_id)
UNION ALL
SELECT unit_id, 'no_owner', building_id FROM in_use
WHERE unit_id NOT IN (SELECT unit_id FROM residents WHERE role = 'propietario')
UNION ALL
SELECT unit_id, 'no_email', building_id FROM in_use
WHERE unit_id NOT IN (SELECT unit_id FROM residents WHERE email IS NOT NULL)
