-- The target's text age as an integer where it is one.
WITH t AS (
  SELECT staffid, age,
    CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(age, ' ') AS INTEGER) END AS age_int
  FROM capacity_building)
SELECT staffid, age, age_int, (age IS NULL OR age_int IS NOT NULL) AS age_ok FROM t
