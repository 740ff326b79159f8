-- Registration pairs at one facility with the same last name and first names one edit apart.
WITH r AS (
  SELECT id, facility_id, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l FROM registration
  WHERE facility_id IS NOT NULL AND length(lower(trim(first_name, ' '))) > 0 AND length(lower(trim(last_name, ' '))) > 0)
SELECT a.facility_id, a.id AS id_a, b.id AS id_b, a.f AS first_a, b.f AS first_b
FROM r a JOIN r b ON a.facility_id = b.facility_id AND a.l = b.l AND a.id < b.id
WHERE levenshtein(a.f, b.f) = 1
