-- Registrations per month and their running total per province code.
WITH m AS (
  SELECT CASE upper(trim(p.province_name, ' ')) WHEN 'LUSAKA' THEN 'LSK' WHEN 'COPPERBELT' THEN 'CBP' WHEN 'EASTERN' THEN 'EP' WHEN 'CENTRAL' THEN 'CP' WHEN 'NORTH-WESTERN' THEN 'NW' WHEN 'MUCHINGA' THEN 'MP' WHEN 'WESTERN' THEN 'WP' WHEN 'LUAPULA' THEN 'LP' WHEN 'SOUTHERN' THEN 'SP' WHEN 'NORTHERN' THEN 'NP' END AS isocode, CAST(date_trunc('month', r.reg_date) AS DATE) AS month, count(*) AS registrations
  FROM registration r LEFT JOIN province p ON r.province_id = p.id
  WHERE r.reg_date IS NOT NULL GROUP BY ALL)
SELECT isocode, month, registrations,
  CAST(sum(registrations) OVER (PARTITION BY isocode ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM m
