-- Province code of each province row.
SELECT id, province_name,
  CASE upper(trim(province_name, ' '))
    WHEN 'LUSAKA' THEN 'LSK' WHEN 'COPPERBELT' THEN 'CBP' WHEN 'EASTERN' THEN 'EP' WHEN 'CENTRAL' THEN 'CP'
    WHEN 'NORTH-WESTERN' THEN 'NW' WHEN 'MUCHINGA' THEN 'MP' WHEN 'WESTERN' THEN 'WP' WHEN 'LUAPULA' THEN 'LP'
    WHEN 'SOUTHERN' THEN 'SP' WHEN 'NORTHERN' THEN 'NP' END AS isocode
FROM province
