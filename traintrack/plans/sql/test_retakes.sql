-- Ids with two or more rows in a test table.
SELECT 'pre' AS test, id AS staffid, count(*) AS sittings, count(DISTINCT t) AS distinct_rows, min(test_date) AS first_date, max(test_date) AS last_date FROM (SELECT *, pre_test AS t FROM pre_test) x GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'post' AS test, id AS staffid, count(*) AS sittings, count(DISTINCT t) AS distinct_rows, min(test_date) AS first_date, max(test_date) AS last_date FROM (SELECT *, post_test AS t FROM post_test) x GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'manager_pre' AS test, id AS staffid, count(*) AS sittings, count(DISTINCT t) AS distinct_rows, min(test_date) AS first_date, max(test_date) AS last_date FROM (SELECT *, manager_test AS t FROM manager_test) x GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'manager_post' AS test, id AS staffid, count(*) AS sittings, count(DISTINCT t) AS distinct_rows, min(test_date) AS first_date, max(test_date) AS last_date FROM (SELECT *, manager_post_test AS t FROM manager_post_test) x GROUP BY id HAVING count(*) >= 2
