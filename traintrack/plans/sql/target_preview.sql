-- Ten target rows with the smallest keys.
SELECT staffid, fullname, financialyear, "quarters", isocode FROM capacity_building ORDER BY staffid LIMIT 10
