-- Sittings per test, financial year and score.
WITH s AS (
SELECT 'pre' AS test, id, CAST(CASE WHEN lower(question_1) = lower(answer_1) THEN 1 ELSE 0 END + CASE WHEN lower(question_2) = lower(answer_2) THEN 1 ELSE 0 END + CASE WHEN lower(question_3) = lower(answer_3) THEN 1 ELSE 0 END + CASE WHEN lower(question_4) = lower(answer_4) THEN 1 ELSE 0 END + CASE WHEN lower(question_5) = lower(answer_5) THEN 1 ELSE 0 END + CASE WHEN lower(question_6) = lower(answer_6) THEN 1 ELSE 0 END + CASE WHEN lower(question_7) = lower(answer_7) THEN 1 ELSE 0 END + CASE WHEN lower(question_8) = lower(answer_8) THEN 1 ELSE 0 END + CASE WHEN lower(question_9) = lower(answer_9) THEN 1 ELSE 0 END + CASE WHEN lower(question_10) = lower(answer_10) THEN 1 ELSE 0 END AS INTEGER) AS score FROM pre_test
UNION ALL SELECT 'post' AS test, id, CAST(CASE WHEN lower(question_1) = lower(answer_1) THEN 1 ELSE 0 END + CASE WHEN lower(question_2) = lower(answer_2) THEN 1 ELSE 0 END + CASE WHEN lower(question_3) = lower(answer_3) THEN 1 ELSE 0 END + CASE WHEN lower(question_4) = lower(answer_4) THEN 1 ELSE 0 END + CASE WHEN lower(question_5) = lower(answer_5) THEN 1 ELSE 0 END + CASE WHEN lower(question_6) = lower(answer_6) THEN 1 ELSE 0 END + CASE WHEN lower(question_7) = lower(answer_7) THEN 1 ELSE 0 END + CASE WHEN lower(question_8) = lower(answer_8) THEN 1 ELSE 0 END + CASE WHEN lower(question_9) = lower(answer_9) THEN 1 ELSE 0 END + CASE WHEN lower(question_10) = lower(answer_10) THEN 1 ELSE 0 END AS INTEGER) AS score FROM post_test
UNION ALL SELECT 'manager_pre' AS test, id, CAST(CASE WHEN lower(question_1) = lower(answer_1) THEN 1 ELSE 0 END + CASE WHEN lower(question_2) = lower(answer_2) THEN 1 ELSE 0 END + CASE WHEN lower(question_3) = lower(answer_3) THEN 1 ELSE 0 END + CASE WHEN lower(question_4) = lower(answer_4) THEN 1 ELSE 0 END + CASE WHEN lower(question_5) = lower(answer_5) THEN 1 ELSE 0 END + CASE WHEN lower(question_6) = lower(answer_6) THEN 1 ELSE 0 END + CASE WHEN lower(question_7) = lower(answer_7) THEN 1 ELSE 0 END + CASE WHEN lower(question_8) = lower(answer_8) THEN 1 ELSE 0 END AS INTEGER) AS score FROM manager_test
UNION ALL SELECT 'manager_post' AS test, id, CAST(CASE WHEN lower(question_1) = lower(answer_1) THEN 1 ELSE 0 END + CASE WHEN lower(question_2) = lower(answer_2) THEN 1 ELSE 0 END + CASE WHEN lower(question_3) = lower(answer_3) THEN 1 ELSE 0 END + CASE WHEN lower(question_4) = lower(answer_4) THEN 1 ELSE 0 END + CASE WHEN lower(question_5) = lower(answer_5) THEN 1 ELSE 0 END + CASE WHEN lower(question_6) = lower(answer_6) THEN 1 ELSE 0 END + CASE WHEN lower(question_7) = lower(answer_7) THEN 1 ELSE 0 END + CASE WHEN lower(question_8) = lower(answer_8) THEN 1 ELSE 0 END AS INTEGER) AS score FROM manager_post_test)
SELECT s.test, CASE WHEN r.reg_date < TIMESTAMP '2024-10-01 00:00:00' THEN '2024' ELSE '2025' END AS financialyear, s.score, count(*) AS sittings
FROM s JOIN registration r ON r.id = s.id GROUP BY ALL
