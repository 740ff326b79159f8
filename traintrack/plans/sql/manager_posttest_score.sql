-- Items answered correctly in each manager post-test sitting, ignoring case.
SELECT id AS staffid, test_date AS mgr_posttestdate, CAST(CASE WHEN lower(question_1) = lower(answer_1) THEN 1 ELSE 0 END + CASE WHEN lower(question_2) = lower(answer_2) THEN 1 ELSE 0 END + CASE WHEN lower(question_3) = lower(answer_3) THEN 1 ELSE 0 END + CASE WHEN lower(question_4) = lower(answer_4) THEN 1 ELSE 0 END + CASE WHEN lower(question_5) = lower(answer_5) THEN 1 ELSE 0 END + CASE WHEN lower(question_6) = lower(answer_6) THEN 1 ELSE 0 END + CASE WHEN lower(question_7) = lower(answer_7) THEN 1 ELSE 0 END + CASE WHEN lower(question_8) = lower(answer_8) THEN 1 ELSE 0 END AS INTEGER) AS mgr_posttestscore
FROM manager_post_test
