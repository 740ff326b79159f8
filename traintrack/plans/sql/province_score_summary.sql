-- Test participation and mean scores per province code and financial year in the target.
SELECT isocode, financialyear, count(*) AS staff,
  count(*) FILTER (WHERE pretestdate IS NOT NULL) AS pre_taken,
  count(*) FILTER (WHERE posttestdate IS NOT NULL) AS post_taken,
  avg(pretestscore) FILTER (WHERE pretestdate IS NOT NULL) AS avg_pre,
  avg(posttestscore) FILTER (WHERE posttestdate IS NOT NULL) AS avg_post,
  avg(posttestscore - pretestscore) FILTER (WHERE pretestdate IS NOT NULL AND posttestdate IS NOT NULL) AS avg_gain
FROM capacity_building GROUP BY isocode, financialyear
