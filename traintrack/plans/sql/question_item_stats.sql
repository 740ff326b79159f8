-- Per test item: sittings, answered, answered correctly and the correct share.
WITH s AS (
SELECT 'pre' AS test, 1 AS item, count(*) AS sittings, count(answer_1) AS answered, CAST(count(*) FILTER (WHERE lower(question_1) = lower(answer_1)) AS BIGINT) AS correct FROM pre_test
UNION ALL SELECT 'pre' AS test, 2 AS item, count(*) AS sittings, count(answer_2) AS answered, CAST(count(*) FILTER (WHERE lower(question_2) = lower(answer_2)) AS BIGINT) AS correct FROM pre_test
UNION ALL SELECT 'pre' AS test, 3 AS item, count(*) AS sittings, count(answer_3) AS answered, CAST(count(*) FILTER (WHERE lower(question_3) = lower(answer_3)) AS BIGINT) AS correct FROM pre_test
UNION ALL SELECT 'pre' AS test, 4 AS item, count(*) AS sittings, count(answer_4) AS answered, CAST(count(*) FILTER (WHERE lower(question_4) = lower(answer_4)) AS BIGINT) AS correct FROM pre_test
UNION ALL SELECT 'pre' AS test, 5 AS item, count(*) AS sittings, count(answer_5) AS answered, CAST(count(*) FILTER (WHERE lower(question_5) = lower(answer_5)) AS BIGINT) AS correct FROM pre_test
UNION ALL SELECT 'pre' AS test, 6 AS item, count(*) AS sittings, count(answer_6) AS answered, CAST(count(*) FILTER (WHERE lower(question_6) = lower(answer_6)) AS BIGINT) AS correct FROM pre_test
UNION ALL SELECT 'pre' AS test, 7 AS item, count(*) AS sittings, count(answer_7) AS answered, CAST(count(*) FILTER (WHERE lower(question_7) = lower(answer_7)) AS BIGINT) AS correct FROM pre_test
UNION ALL SELECT 'pre' AS test, 8 AS item, count(*) AS sittings, count(answer_8) AS answered, CAST(count(*) FILTER (WHERE lower(question_8) = lower(answer_8)) AS BIGINT) AS correct FROM pre_test
UNION ALL SELECT 'pre' AS test, 9 AS item, count(*) AS sittings, count(answer_9) AS answered, CAST(count(*) FILTER (WHERE lower(question_9) = lower(answer_9)) AS BIGINT) AS correct FROM pre_test
UNION ALL SELECT 'pre' AS test, 10 AS item, count(*) AS sittings, count(answer_10) AS answered, CAST(count(*) FILTER (WHERE lower(question_10) = lower(answer_10)) AS BIGINT) AS correct FROM pre_test
UNION ALL SELECT 'post' AS test, 1 AS item, count(*) AS sittings, count(answer_1) AS answered, CAST(count(*) FILTER (WHERE lower(question_1) = lower(answer_1)) AS BIGINT) AS correct FROM post_test
UNION ALL SELECT 'post' AS test, 2 AS item, count(*) AS sittings, count(answer_2) AS answered, CAST(count(*) FILTER (WHERE lower(question_2) = lower(answer_2)) AS BIGINT) AS correct FROM post_test
UNION ALL SELECT 'post' AS test, 3 AS item, count(*) AS sittings, count(answer_3) AS answered, CAST(count(*) FILTER (WHERE lower(question_3) = lower(answer_3)) AS BIGINT) AS correct FROM post_test
UNION ALL SELECT 'post' AS test, 4 AS item, count(*) AS sittings, count(answer_4) AS answered, CAST(count(*) FILTER (WHERE lower(question_4) = lower(answer_4)) AS BIGINT) AS correct FROM post_test
UNION ALL SELECT 'post' AS test, 5 AS item, count(*) AS sittings, count(answer_5) AS answered, CAST(count(*) FILTER (WHERE lower(question_5) = lower(answer_5)) AS BIGINT) AS correct FROM post_test
UNION ALL SELECT 'post' AS test, 6 AS item, count(*) AS sittings, count(answer_6) AS answered, CAST(count(*) FILTER (WHERE lower(question_6) = lower(answer_6)) AS BIGINT) AS correct FROM post_test
UNION ALL SELECT 'post' AS test, 7 AS item, count(*) AS sittings, count(answer_7) AS answered, CAST(count(*) FILTER (WHERE lower(question_7) = lower(answer_7)) AS BIGINT) AS correct FROM post_test
UNION ALL SELECT 'post' AS test, 8 AS item, count(*) AS sittings, count(answer_8) AS answered, CAST(count(*) FILTER (WHERE lower(question_8) = lower(answer_8)) AS BIGINT) AS correct FROM post_test
UNION ALL SELECT 'post' AS test, 9 AS item, count(*) AS sittings, count(answer_9) AS answered, CAST(count(*) FILTER (WHERE lower(question_9) = lower(answer_9)) AS BIGINT) AS correct FROM post_test
UNION ALL SELECT 'post' AS test, 10 AS item, count(*) AS sittings, count(answer_10) AS answered, CAST(count(*) FILTER (WHERE lower(question_10) = lower(answer_10)) AS BIGINT) AS correct FROM post_test
UNION ALL SELECT 'manager_pre' AS test, 1 AS item, count(*) AS sittings, count(answer_1) AS answered, CAST(count(*) FILTER (WHERE lower(question_1) = lower(answer_1)) AS BIGINT) AS correct FROM manager_test
UNION ALL SELECT 'manager_pre' AS test, 2 AS item, count(*) AS sittings, count(answer_2) AS answered, CAST(count(*) FILTER (WHERE lower(question_2) = lower(answer_2)) AS BIGINT) AS correct FROM manager_test
UNION ALL SELECT 'manager_pre' AS test, 3 AS item, count(*) AS sittings, count(answer_3) AS answered, CAST(count(*) FILTER (WHERE lower(question_3) = lower(answer_3)) AS BIGINT) AS correct FROM manager_test
UNION ALL SELECT 'manager_pre' AS test, 4 AS item, count(*) AS sittings, count(answer_4) AS answered, CAST(count(*) FILTER (WHERE lower(question_4) = lower(answer_4)) AS BIGINT) AS correct FROM manager_test
UNION ALL SELECT 'manager_pre' AS test, 5 AS item, count(*) AS sittings, count(answer_5) AS answered, CAST(count(*) FILTER (WHERE lower(question_5) = lower(answer_5)) AS BIGINT) AS correct FROM manager_test
UNION ALL SELECT 'manager_pre' AS test, 6 AS item, count(*) AS sittings, count(answer_6) AS answered, CAST(count(*) FILTER (WHERE lower(question_6) = lower(answer_6)) AS BIGINT) AS correct FROM manager_test
UNION ALL SELECT 'manager_pre' AS test, 7 AS item, count(*) AS sittings, count(answer_7) AS answered, CAST(count(*) FILTER (WHERE lower(question_7) = lower(answer_7)) AS BIGINT) AS correct FROM manager_test
UNION ALL SELECT 'manager_pre' AS test, 8 AS item, count(*) AS sittings, count(answer_8) AS answered, CAST(count(*) FILTER (WHERE lower(question_8) = lower(answer_8)) AS BIGINT) AS correct FROM manager_test
UNION ALL SELECT 'manager_post' AS test, 1 AS item, count(*) AS sittings, count(answer_1) AS answered, CAST(count(*) FILTER (WHERE lower(question_1) = lower(answer_1)) AS BIGINT) AS correct FROM manager_post_test
UNION ALL SELECT 'manager_post' AS test, 2 AS item, count(*) AS sittings, count(answer_2) AS answered, CAST(count(*) FILTER (WHERE lower(question_2) = lower(answer_2)) AS BIGINT) AS correct FROM manager_post_test
UNION ALL SELECT 'manager_post' AS test, 3 AS item, count(*) AS sittings, count(answer_3) AS answered, CAST(count(*) FILTER (WHERE lower(question_3) = lower(answer_3)) AS BIGINT) AS correct FROM manager_post_test
UNION ALL SELECT 'manager_post' AS test, 4 AS item, count(*) AS sittings, count(answer_4) AS answered, CAST(count(*) FILTER (WHERE lower(question_4) = lower(answer_4)) AS BIGINT) AS correct FROM manager_post_test
UNION ALL SELECT 'manager_post' AS test, 5 AS item, count(*) AS sittings, count(answer_5) AS answered, CAST(count(*) FILTER (WHERE lower(question_5) = lower(answer_5)) AS BIGINT) AS correct FROM manager_post_test
UNION ALL SELECT 'manager_post' AS test, 6 AS item, count(*) AS sittings, count(answer_6) AS answered, CAST(count(*) FILTER (WHERE lower(question_6) = lower(answer_6)) AS BIGINT) AS correct FROM manager_post_test
UNION ALL SELECT 'manager_post' AS test, 7 AS item, count(*) AS sittings, count(answer_7) AS answered, CAST(count(*) FILTER (WHERE lower(question_7) = lower(answer_7)) AS BIGINT) AS correct FROM manager_post_test
UNION ALL SELECT 'manager_post' AS test, 8 AS item, count(*) AS sittings, count(answer_8) AS answered, CAST(count(*) FILTER (WHERE lower(question_8) = lower(answer_8)) AS BIGINT) AS correct FROM manager_post_test)
SELECT test, CAST(item AS INTEGER) AS item, sittings, answered, correct, CASE WHEN sittings > 0 THEN correct / sittings END AS share_correct FROM s
