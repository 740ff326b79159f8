-- Reference values that point to no row.
SELECT 'registration.province_id' AS relation, province_id AS ref_id, count(*) AS rows FROM registration
  WHERE province_id IS NOT NULL AND province_id NOT IN (SELECT id FROM province) GROUP BY province_id
UNION ALL SELECT 'registration.district_id', district_id, count(*) FROM registration
  WHERE district_id IS NOT NULL AND district_id NOT IN (SELECT id FROM district) GROUP BY district_id
UNION ALL SELECT 'registration.facility_id', facility_id, count(*) FROM registration
  WHERE facility_id IS NOT NULL AND facility_id NOT IN (SELECT id FROM facility) GROUP BY facility_id
UNION ALL SELECT 'registration.stakeholder_id', stakeholder_id, count(*) FROM registration
  WHERE stakeholder_id IS NOT NULL AND stakeholder_id NOT IN (SELECT id FROM stakeholders) GROUP BY stakeholder_id
UNION ALL SELECT 'pre_test.id', id, count(*) FROM pre_test WHERE id NOT IN (SELECT id FROM registration) GROUP BY id
UNION ALL SELECT 'post_test.id', id, count(*) FROM post_test WHERE id NOT IN (SELECT id FROM registration) GROUP BY id
UNION ALL SELECT 'manager_test.id', id, count(*) FROM manager_test WHERE id NOT IN (SELECT id FROM registration) GROUP BY id
UNION ALL SELECT 'manager_post_test.id', id, count(*) FROM manager_post_test WHERE id NOT IN (SELECT id FROM registration) GROUP BY id
