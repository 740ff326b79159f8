-- Registrations per staff type that sat each of the four tests.
SELECT r.staff_type, count(*) AS registrations,
  count(*) FILTER (WHERE r.id IN (SELECT id FROM pre_test)) AS with_pre,
  count(*) FILTER (WHERE r.id IN (SELECT id FROM post_test)) AS with_post,
  count(*) FILTER (WHERE r.id IN (SELECT id FROM manager_test)) AS with_mgr_pre,
  count(*) FILTER (WHERE r.id IN (SELECT id FROM manager_post_test)) AS with_mgr_post
FROM registration r GROUP BY r.staff_type
