-- Rows in the target.
SELECT count(*) AS row_count FROM capacity_building
