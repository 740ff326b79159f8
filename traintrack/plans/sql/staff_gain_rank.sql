-- Dense rank of score gain within each facility name in the target.
SELECT staffid, facility_name, CAST(posttestscore - pretestscore AS INTEGER) AS gain,
  CAST(dense_rank() OVER (PARTITION BY facility_name ORDER BY posttestscore - pretestscore DESC) AS INTEGER) AS gain_rank
FROM capacity_building
WHERE pretestdate IS NOT NULL AND posttestdate IS NOT NULL AND pretestscore IS NOT NULL AND posttestscore IS NOT NULL
