-- National id numbers, digits only, held by two or more registrations.
WITH r AS (SELECT *, regexp_replace(nrc, '[^0-9]', '', 'g') AS nrc_digits FROM registration)
SELECT nrc_digits, count(*) AS registrations, min(id) AS first_id, max(id) AS last_id,
  min(reg_date) AS first_reg_date, max(reg_date) AS last_reg_date
FROM r WHERE nrc_digits IS NOT NULL AND nrc_digits <> '' GROUP BY nrc_digits HAVING count(*) >= 2
