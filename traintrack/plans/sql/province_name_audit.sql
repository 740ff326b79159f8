-- Each province row, its code and the registrations using it.
SELECT p.id, p.province_name, CASE upper(trim(p.province_name, ' ')) WHEN 'LUSAKA' THEN 'LSK' WHEN 'COPPERBELT' THEN 'CBP' WHEN 'EASTERN' THEN 'EP' WHEN 'CENTRAL' THEN 'CP' WHEN 'NORTH-WESTERN' THEN 'NW' WHEN 'MUCHINGA' THEN 'MP' WHEN 'WESTERN' THEN 'WP' WHEN 'LUAPULA' THEN 'LP' WHEN 'SOUTHERN' THEN 'SP' WHEN 'NORTHERN' THEN 'NP' END AS isocode, coalesce(c.n, 0) AS registrations
FROM province p LEFT JOIN (SELECT province_id, count(*) AS n FROM registration GROUP BY province_id) c ON c.province_id = p.id
