-- Columns each source table needs, compared with what it holds.
WITH expected(table_name, column_name, expected_type, pos) AS (VALUES
  ('registration', 'id', 'bigint', 0),
  ('registration', 'reg_date', 'timestamp_ntz', 1),
  ('registration', 'first_name', 'string', 2),
  ('registration', 'last_name', 'string', 3),
  ('registration', 'decision', 'string', 4),
  ('registration', 'training_type', 'string', 5),
  ('registration', 'staff_type', 'string', 6),
  ('registration', 'nrc', 'string', 7),
  ('registration', 'sex', 'string', 8),
  ('registration', 'age', 'string', 9),
  ('registration', 'role', 'string', 10),
  ('registration', 'education', 'string', 11),
  ('registration', 'used_smartcare', 'string', 12),
  ('registration', 'currently_using', 'string', 13),
  ('registration', 'province_id', 'bigint', 14),
  ('registration', 'district_id', 'bigint', 15),
  ('registration', 'facility_id', 'bigint', 16),
  ('registration', 'stakeholder_id', 'bigint', 17),
  ('province', 'id', 'bigint', 0),
  ('province', 'province_name', 'string', 1),
  ('district', 'id', 'bigint', 0),
  ('district', 'district_name', 'string', 1),
  ('facility', 'id', 'bigint', 0),
  ('facility', 'facility_name', 'string', 1),
  ('stakeholders', 'id', 'bigint', 0),
  ('stakeholders', 'stakeholder_name', 'string', 1),
  ('pre_test', 'id', 'bigint', 0),
  ('pre_test', 'test_date', 'timestamp_ntz', 1),
  ('pre_test', 'question_1', 'string', 2),
  ('pre_test', 'question_2', 'string', 3),
  ('pre_test', 'question_3', 'string', 4),
  ('pre_test', 'question_4', 'string', 5),
  ('pre_test', 'question_5', 'string', 6),
  ('pre_test', 'question_6', 'string', 7),
  ('pre_test', 'question_7', 'string', 8),
  ('pre_test', 'question_8', 'string', 9),
  ('pre_test', 'question_9', 'string', 10),
  ('pre_test', 'question_10', 'string', 11),
  ('pre_test', 'answer_1', 'string', 12),
  ('pre_test', 'answer_2', 'string', 13),
  ('pre_test', 'answer_3', 'string', 14),
  ('pre_test', 'answer_4', 'string', 15),
  ('pre_test', 'answer_5', 'string', 16),
  ('pre_test', 'answer_6', 'string', 17),
  ('pre_test', 'answer_7', 'string', 18),
  ('pre_test', 'answer_8', 'string', 19),
  ('pre_test', 'answer_9', 'string', 20),
  ('pre_test', 'answer_10', 'string', 21),
  ('post_test', 'id', 'bigint', 0),
  ('post_test', 'test_date', 'timestamp_ntz', 1),
  ('post_test', 'question_1', 'string', 2),
  ('post_test', 'question_2', 'string', 3),
  ('post_test', 'question_3', 'string', 4),
  ('post_test', 'question_4', 'string', 5),
  ('post_test', 'question_5', 'string', 6),
  ('post_test', 'question_6', 'string', 7),
  ('post_test', 'question_7', 'string', 8),
  ('post_test', 'question_8', 'string', 9),
  ('post_test', 'question_9', 'string', 10),
  ('post_test', 'question_10', 'string', 11),
  ('post_test', 'answer_1', 'string', 12),
  ('post_test', 'answer_2', 'string', 13),
  ('post_test', 'answer_3', 'string', 14),
  ('post_test', 'answer_4', 'string', 15),
  ('post_test', 'answer_5', 'string', 16),
  ('post_test', 'answer_6', 'string', 17),
  ('post_test', 'answer_7', 'string', 18),
  ('post_test', 'answer_8', 'string', 19),
  ('post_test', 'answer_9', 'string', 20),
  ('post_test', 'answer_10', 'string', 21),
  ('manager_test', 'id', 'bigint', 0),
  ('manager_test', 'test_date', 'timestamp_ntz', 1),
  ('manager_test', 'question_1', 'string', 2),
  ('manager_test', 'question_2', 'string', 3),
  ('manager_test', 'question_3', 'string', 4),
  ('manager_test', 'question_4', 'string', 5),
  ('manager_test', 'question_5', 'string', 6),
  ('manager_test', 'question_6', 'string', 7),
  ('manager_test', 'question_7', 'string', 8),
  ('manager_test', 'question_8', 'string', 9),
  ('manager_test', 'answer_1', 'string', 10),
  ('manager_test', 'answer_2', 'string', 11),
  ('manager_test', 'answer_3', 'string', 12),
  ('manager_test', 'answer_4', 'string', 13),
  ('manager_test', 'answer_5', 'string', 14),
  ('manager_test', 'answer_6', 'string', 15),
  ('manager_test', 'answer_7', 'string', 16),
  ('manager_test', 'answer_8', 'string', 17),
  ('manager_post_test', 'id', 'bigint', 0),
  ('manager_post_test', 'test_date', 'timestamp_ntz', 1),
  ('manager_post_test', 'question_1', 'string', 2),
  ('manager_post_test', 'question_2', 'string', 3),
  ('manager_post_test', 'question_3', 'string', 4),
  ('manager_post_test', 'question_4', 'string', 5),
  ('manager_post_test', 'question_5', 'string', 6),
  ('manager_post_test', 'question_6', 'string', 7),
  ('manager_post_test', 'question_7', 'string', 8),
  ('manager_post_test', 'question_8', 'string', 9),
  ('manager_post_test', 'answer_1', 'string', 10),
  ('manager_post_test', 'answer_2', 'string', 11),
  ('manager_post_test', 'answer_3', 'string', 12),
  ('manager_post_test', 'answer_4', 'string', 13),
  ('manager_post_test', 'answer_5', 'string', 14),
  ('manager_post_test', 'answer_6', 'string', 15),
  ('manager_post_test', 'answer_7', 'string', 16),
  ('manager_post_test', 'answer_8', 'string', 17)),
found AS (
  SELECT table_name, lower(column_name) AS column_name,
    CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS found_type
  FROM information_schema.columns WHERE table_name IN ('registration', 'province', 'district', 'facility', 'stakeholders', 'pre_test', 'post_test', 'manager_test', 'manager_post_test'))
SELECT e.table_name, e.column_name, e.expected_type, f.found_type,
  CASE WHEN f.found_type IS NULL THEN 'missing'
       WHEN f.found_type = e.expected_type OR (e.expected_type = 'bigint' AND f.found_type = 'int')
         OR (e.expected_type = 'timestamp_ntz' AND f.found_type = 'timestamp') THEN 'ok'
       ELSE 'type_mismatch' END AS status
FROM expected e LEFT JOIN found f ON f.table_name = e.table_name AND f.column_name = lower(e.column_name)
UNION ALL
SELECT f.table_name, f.column_name, NULL, f.found_type, 'extra'
FROM found f LEFT JOIN expected e ON f.table_name = e.table_name AND f.column_name = lower(e.column_name)
WHERE e.column_name IS NULL
