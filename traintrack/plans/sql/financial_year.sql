-- The two-valued financial year of each registration.
SELECT id AS staffid, reg_date, CASE WHEN reg_date < TIMESTAMP '2024-10-01 00:00:00' THEN '2024' ELSE '2025' END AS financialyear
FROM registration
