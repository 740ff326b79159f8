-- Use of the records system per district.
WITH g AS (
  SELECT district_id, count(*) AS registrations,
    count(*) FILTER (WHERE lower(trim(used_smartcare, ' ')) IN ('yes', 'y')) AS used_yes,
    count(*) FILTER (WHERE lower(trim(currently_using, ' ')) IN ('yes', 'y')) AS currently_yes
  FROM registration GROUP BY district_id)
SELECT g.district_id, d.district_name, g.registrations, g.used_yes, g.currently_yes,
  g.used_yes / g.registrations AS share_used, g.currently_yes / g.registrations AS share_current
FROM g LEFT JOIN district d ON g.district_id = d.id
