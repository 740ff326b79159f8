-- Target rows whose registration no longer exists.
SELECT staffid, reg_date, updated_at FROM capacity_building t
WHERE NOT EXISTS (SELECT 1 FROM registration r WHERE r.id = t.staffid)
