-- Every message with whether it is a JSON object and its 28 decoded fields.
WITH decoded AS (
  SELECT msg_offset, coalesce(json_type(j) = 'OBJECT', false) AS parsed,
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
)
SELECT msg_offset, parsed, CASE WHEN parsed THEN staffid END AS staffid, CASE WHEN parsed THEN fullname END AS fullname, CASE WHEN parsed THEN reg_date END AS reg_date, CASE WHEN parsed THEN decision END AS decision, CASE WHEN parsed THEN training_type END AS training_type, CASE WHEN parsed THEN staff_type END AS staff_type, CASE WHEN parsed THEN nrc END AS nrc, CASE WHEN parsed THEN sex END AS sex, CASE WHEN parsed THEN age END AS age, CASE WHEN parsed THEN job_role END AS job_role, CASE WHEN parsed THEN education END AS education, CASE WHEN parsed THEN used_smartcare END AS used_smartcare, CASE WHEN parsed THEN currently_using END AS currently_using, CASE WHEN parsed THEN stakeholder_name END AS stakeholder_name, CASE WHEN parsed THEN facility_name END AS facility_name, CASE WHEN parsed THEN province_name END AS province_name, CASE WHEN parsed THEN district_name END AS district_name, CASE WHEN parsed THEN financialyear END AS financialyear, CASE WHEN parsed THEN quarters END AS quarters, CASE WHEN parsed THEN isocode END AS isocode, CASE WHEN parsed THEN pretestdate END AS pretestdate, CASE WHEN parsed THEN pretestscore END AS pretestscore, CASE WHEN parsed THEN posttestdate END AS posttestdate, CASE WHEN parsed THEN posttestscore END AS posttestscore, CASE WHEN parsed THEN mgr_pretestdate END AS mgr_pretestdate, CASE WHEN parsed THEN mgr_pretestscore END AS mgr_pretestscore, CASE WHEN parsed THEN mgr_posttestdate END AS mgr_posttestdate, CASE WHEN parsed THEN mgr_posttestscore END AS mgr_posttestscore FROM decoded
