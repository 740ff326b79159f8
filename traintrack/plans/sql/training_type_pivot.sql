-- Registrations per training type in each of the two financial years.
SELECT training_type,
  count(*) FILTER (WHERE reg_date < TIMESTAMP '2024-10-01 00:00:00') AS fy_2024,
  count(*) FILTER (WHERE reg_date IS NULL OR reg_date >= TIMESTAMP '2024-10-01 00:00:00') AS fy_2025,
  count(*) AS total
FROM registration GROUP BY training_type
