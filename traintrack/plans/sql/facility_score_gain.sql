-- Mean pre-test and post-test scores of each facility's registrations.
WITH pre AS (SELECT id, count(*) AS n, sum(CASE WHEN lower(question_1) = lower(answer_1) THEN 1 ELSE 0 END + CASE WHEN lower(question_2) = lower(answer_2) THEN 1 ELSE 0 END + CASE WHEN lower(question_3) = lower(answer_3) THEN 1 ELSE 0 END + CASE WHEN lower(question_4) = lower(answer_4) THEN 1 ELSE 0 END + CASE WHEN lower(question_5) = lower(answer_5) THEN 1 ELSE 0 END + CASE WHEN lower(question_6) = lower(answer_6) THEN 1 ELSE 0 END + CASE WHEN lower(question_7) = lower(answer_7) THEN 1 ELSE 0 END + CASE WHEN lower(question_8) = lower(answer_8) THEN 1 ELSE 0 END + CASE WHEN lower(question_9) = lower(answer_9) THEN 1 ELSE 0 END + CASE WHEN lower(question_10) = lower(answer_10) THEN 1 ELSE 0 END) AS s FROM pre_test GROUP BY id),
post AS (SELECT id, count(*) AS n, sum(CASE WHEN lower(question_1) = lower(answer_1) THEN 1 ELSE 0 END + CASE WHEN lower(question_2) = lower(answer_2) THEN 1 ELSE 0 END + CASE WHEN lower(question_3) = lower(answer_3) THEN 1 ELSE 0 END + CASE WHEN lower(question_4) = lower(answer_4) THEN 1 ELSE 0 END + CASE WHEN lower(question_5) = lower(answer_5) THEN 1 ELSE 0 END + CASE WHEN lower(question_6) = lower(answer_6) THEN 1 ELSE 0 END + CASE WHEN lower(question_7) = lower(answer_7) THEN 1 ELSE 0 END + CASE WHEN lower(question_8) = lower(answer_8) THEN 1 ELSE 0 END + CASE WHEN lower(question_9) = lower(answer_9) THEN 1 ELSE 0 END + CASE WHEN lower(question_10) = lower(answer_10) THEN 1 ELSE 0 END) AS s FROM post_test GROUP BY id),
g AS (
  SELECT r.facility_id, count(*) AS registrations,
    CAST(coalesce(sum(pre.n), 0) AS BIGINT) AS pre_sittings, sum(pre.s) AS pre_s,
    CAST(coalesce(sum(post.n), 0) AS BIGINT) AS post_sittings, sum(post.s) AS post_s
  FROM registration r LEFT JOIN pre ON pre.id = r.id LEFT JOIN post ON post.id = r.id
  GROUP BY r.facility_id)
SELECT g.facility_id, f.facility_name, g.registrations,
  g.pre_sittings, CASE WHEN g.pre_sittings > 0 THEN g.pre_s / g.pre_sittings END AS avg_pre,
  g.post_sittings, CASE WHEN g.post_sittings > 0 THEN g.post_s / g.post_sittings END AS avg_post,
  CASE WHEN g.pre_sittings > 0 AND g.post_sittings > 0 THEN g.post_s / g.post_sittings - g.pre_s / g.pre_sittings END AS gain
FROM g LEFT JOIN facility f ON f.id = g.facility_id
