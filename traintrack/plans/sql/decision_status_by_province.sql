-- Registrations per province code and folded decision.
SELECT CASE upper(trim(p.province_name, ' ')) WHEN 'LUSAKA' THEN 'LSK' WHEN 'COPPERBELT' THEN 'CBP' WHEN 'EASTERN' THEN 'EP' WHEN 'CENTRAL' THEN 'CP' WHEN 'NORTH-WESTERN' THEN 'NW' WHEN 'MUCHINGA' THEN 'MP' WHEN 'WESTERN' THEN 'WP' WHEN 'LUAPULA' THEN 'LP' WHEN 'SOUTHERN' THEN 'SP' WHEN 'NORTHERN' THEN 'NP' END AS isocode, lower(trim(r.decision, ' ')) AS decision_norm, count(*) AS registrations
FROM registration r LEFT JOIN province p ON r.province_id = p.id GROUP BY ALL
