-- First name, one space, last name; NULL when either is NULL.
SELECT id AS staffid, first_name || ' ' || last_name AS fullname FROM registration
