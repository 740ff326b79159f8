-- Manager-test sittings of registrations that are not managers.
WITH nm AS (SELECT id, staff_type FROM registration WHERE NOT coalesce(lower(trim(staff_type, ' ')) = 'manager', false))
SELECT 'manager_pre' AS test, t.id AS staffid, nm.staff_type, count(*) AS sittings FROM manager_test t JOIN nm ON nm.id = t.id GROUP BY ALL
UNION ALL
SELECT 'manager_post', t.id, nm.staff_type, count(*) FROM manager_post_test t JOIN nm ON nm.id = t.id GROUP BY ALL
