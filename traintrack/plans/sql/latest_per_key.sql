-- The highest-offset decoded message of each staffid.
WITH decoded AS (
  SELECT msg_offset,
    CASE WHEN regexp_matches(json_extract_string(j, '$.staffid'), '^[+-]?[0-9]+$') THEN TRY_CAST(json_extract_string(j, '$.staffid') AS BIGINT) END AS staffid,
    json_extract_string(j, '$.fullname') AS fullname,
    json_extract_string(j, '$.reg_date') AS reg_date,
    json_extract_string(j, '$.decision') AS decision,
    json_extract_string(j, '$.training_type') AS training_type,
    json_extract_string(j, '$.staff_type') AS staff_type,
    json_extract_string(j, '$.nrc') AS nrc,
    json_extract_string(j, '$.sex') AS sex,
    json_extract_string(j, '$.age') AS age,
    json_extract_string(j, '$.job_role') AS job_role,
    json_extract_string(j, '$.education') AS education,
    json_extract_string(j, '$.used_smartcare') AS used_smartcare,
    json_extract_string(j, '$.currently_using') AS currently_using,
    json_extract_string(j, '$.stakeholder_name') AS stakeholder_name,
    json_extract_string(j, '$.facility_name') AS facility_name,
    json_extract_string(j, '$.province_name') AS province_name,
    json_extract_string(j, '$.district_name') AS district_name,
    json_extract_string(j, '$.financialyear') AS financialyear,
    json_extract_string(j, '$.quarters') AS quarters,
    json_extract_string(j, '$.isocode') AS isocode,
    json_extract_string(j, '$.pretestdate') AS pretestdate,
    CASE WHEN regexp_matches(json_extract_string(j, '$.pretestscore'), '^[+-]?[0-9]+$') THEN TRY_CAST(json_extract_string(j, '$.pretestscore') AS INTEGER) END AS pretestscore,
    json_extract_string(j, '$.posttestdate') AS posttestdate,
    CASE WHEN regexp_matches(json_extract_string(j, '$.posttestscore'), '^[+-]?[0-9]+$') THEN TRY_CAST(json_extract_string(j, '$.posttestscore') AS INTEGER) END AS posttestscore,
    json_extract_string(j, '$.mgr_pretestdate') AS mgr_pretestdate,
    CASE WHEN regexp_matches(json_extract_string(j, '$.mgr_pretestscore'), '^[+-]?[0-9]+$') THEN TRY_CAST(json_extract_string(j, '$.mgr_pretestscore') AS INTEGER) END AS mgr_pretestscore,
    json_extract_string(j, '$.mgr_posttestdate') AS mgr_posttestdate,
    CASE WHEN regexp_matches(json_extract_string(j, '$.mgr_posttestscore'), '^[+-]?[0-9]+$') THEN TRY_CAST(json_extract_string(j, '$.mgr_posttestscore') AS INTEGER) END AS mgr_posttestscore
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM training_messages) m
  WHERE coalesce(json_type(j) = 'OBJECT', false)),
r AS (SELECT *, row_number() OVER (PARTITION BY staffid ORDER BY msg_offset DESC) AS rn FROM decoded WHERE staffid IS NOT NULL)
SELECT msg_offset, staffid, fullname, reg_date, decision, training_type, staff_type, nrc, sex, age, job_role, education, used_smartcare, currently_using, stakeholder_name, facility_name, province_name, district_name, financialyear, quarters, isocode, pretestdate, pretestscore, posttestdate, posttestscore, mgr_pretestdate, mgr_pretestscore, mgr_posttestdate, mgr_posttestscore FROM r WHERE rn = 1
