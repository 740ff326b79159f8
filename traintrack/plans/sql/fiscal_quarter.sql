-- Fiscal quarter of each registration, the year starting in October.
SELECT id AS staffid, reg_date,
  CASE WHEN month(reg_date) IN (10, 11, 12) THEN 'Q1' WHEN month(reg_date) IN (1, 2, 3) THEN 'Q2'
       WHEN month(reg_date) IN (4, 5, 6) THEN 'Q3' WHEN month(reg_date) IN (7, 8, 9) THEN 'Q4' END AS "quarters"
FROM registration
