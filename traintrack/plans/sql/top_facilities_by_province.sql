-- The five facilities with most registrations in each province code.
WITH c AS (
  SELECT CASE upper(trim(p.province_name, ' ')) WHEN 'LUSAKA' THEN 'LSK' WHEN 'COPPERBELT' THEN 'CBP' WHEN 'EASTERN' THEN 'EP' WHEN 'CENTRAL' THEN 'CP' WHEN 'NORTH-WESTERN' THEN 'NW' WHEN 'MUCHINGA' THEN 'MP' WHEN 'WESTERN' THEN 'WP' WHEN 'LUAPULA' THEN 'LP' WHEN 'SOUTHERN' THEN 'SP' WHEN 'NORTHERN' THEN 'NP' END AS isocode, r.facility_id, count(*) AS registrations
  FROM registration r LEFT JOIN province p ON r.province_id = p.id
  WHERE r.facility_id IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY isocode ORDER BY registrations DESC, facility_id) AS rank FROM c)
SELECT k.isocode, CAST(k.rank AS INTEGER) AS rank, k.facility_id, f.facility_name, k.registrations
FROM k LEFT JOIN facility f ON k.facility_id = f.id WHERE k.rank <= 5
