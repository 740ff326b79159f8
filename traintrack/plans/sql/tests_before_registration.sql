-- Test sittings dated before their registration.
WITH s AS (
SELECT 'pre' AS test, id, test_date FROM pre_test
UNION ALL SELECT 'post' AS test, id, test_date FROM post_test
UNION ALL SELECT 'manager_pre' AS test, id, test_date FROM manager_test
UNION ALL SELECT 'manager_post' AS test, id, test_date FROM manager_post_test)
SELECT s.test, s.id AS staffid, r.reg_date, s.test_date, CAST((epoch_us(r.reg_date) - epoch_us(s.test_date)) // 86400000000 AS INTEGER) AS days_before
FROM s JOIN registration r ON r.id = s.id WHERE s.test_date IS NOT NULL AND r.reg_date IS NOT NULL AND s.test_date < r.reg_date
