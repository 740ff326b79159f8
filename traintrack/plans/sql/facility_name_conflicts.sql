-- Folded facility names shared by several facility ids.
WITH f AS (
  SELECT id, lower(regexp_replace(trim(facility_name, ' '), ' +', ' ', 'g')) AS name_norm
  FROM facility WHERE facility_name IS NOT NULL),
c AS (SELECT facility_id, count(*) AS n FROM registration GROUP BY facility_id)
SELECT name_norm, count(*) AS facilities, min(id) AS min_id, max(id) AS max_id, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS registrations
FROM f LEFT JOIN c ON c.facility_id = f.id GROUP BY name_norm HAVING count(*) >= 2
