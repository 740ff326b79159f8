-- Object messages reduced to the 28 record keys as text.
WITH decoded AS (
  SELECT msg_offset,
    json_extract_string(j, '$.staffid') AS staffid,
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
    json_extract_string(j, '$.pretestscore') AS pretestscore,
    json_extract_string(j, '$.posttestdate') AS posttestdate,
    json_extract_string(j, '$.posttestscore') AS posttestscore,
    json_extract_string(j, '$.mgr_pretestdate') AS mgr_pretestdate,
    json_extract_string(j, '$.mgr_pretestscore') AS mgr_pretestscore,
    json_extract_string(j, '$.mgr_posttestdate') AS mgr_posttestdate,
    json_extract_string(j, '$.mgr_posttestscore') AS mgr_posttestscore
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM training_messages) m
  WHERE coalesce(json_type(j) = 'OBJECT', false))
SELECT msg_offset, staffid, fullname, reg_date, decision, training_type, staff_type, nrc, sex, age, job_role, education, used_smartcare, currently_using, stakeholder_name, facility_name, province_name, district_name, financialyear, quarters, isocode, pretestdate, pretestscore, posttestdate, posttestscore, mgr_pretestdate, mgr_pretestscore, mgr_posttestdate, mgr_posttestscore FROM decoded
