-- Decoded messages per load batch of 100 in offset order.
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
checked AS (SELECT *, coalesce(
    CASE WHEN staffid IS NULL THEN 'null_key' END,
    CASE WHEN length(rtrim(fullname, ' ')) > 255 THEN 'too_wide:fullname' END,
    CASE WHEN reg_date IS NOT NULL AND (NOT regexp_matches(reg_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') OR TRY_CAST(reg_date AS TIMESTAMP) IS NULL) THEN 'bad_timestamp:reg_date' END,
    CASE WHEN length(rtrim(decision, ' ')) > 64 THEN 'too_wide:decision' END,
    CASE WHEN length(rtrim(training_type, ' ')) > 128 THEN 'too_wide:training_type' END,
    CASE WHEN length(rtrim(staff_type, ' ')) > 128 THEN 'too_wide:staff_type' END,
    CASE WHEN length(rtrim(nrc, ' ')) > 64 THEN 'too_wide:nrc' END,
    CASE WHEN length(rtrim(sex, ' ')) > 16 THEN 'too_wide:sex' END,
    CASE WHEN length(rtrim(age, ' ')) > 64 THEN 'too_wide:age' END,
    CASE WHEN length(rtrim(job_role, ' ')) > 128 THEN 'too_wide:job_role' END,
    CASE WHEN length(rtrim(education, ' ')) > 128 THEN 'too_wide:education' END,
    CASE WHEN length(rtrim(used_smartcare, ' ')) > 32 THEN 'too_wide:used_smartcare' END,
    CASE WHEN length(rtrim(currently_using, ' ')) > 32 THEN 'too_wide:currently_using' END,
    CASE WHEN length(rtrim(stakeholder_name, ' ')) > 255 THEN 'too_wide:stakeholder_name' END,
    CASE WHEN length(rtrim(facility_name, ' ')) > 255 THEN 'too_wide:facility_name' END,
    CASE WHEN length(rtrim(province_name, ' ')) > 128 THEN 'too_wide:province_name' END,
    CASE WHEN length(rtrim(district_name, ' ')) > 128 THEN 'too_wide:district_name' END,
    CASE WHEN length(rtrim(financialyear, ' ')) > 8 THEN 'too_wide:financialyear' END,
    CASE WHEN length(rtrim(quarters, ' ')) > 4 THEN 'too_wide:quarters' END,
    CASE WHEN length(rtrim(isocode, ' ')) > 8 THEN 'too_wide:isocode' END,
    CASE WHEN pretestdate IS NOT NULL AND (NOT regexp_matches(pretestdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') OR TRY_CAST(pretestdate AS TIMESTAMP) IS NULL) THEN 'bad_timestamp:pretestdate' END,
    CASE WHEN posttestdate IS NOT NULL AND (NOT regexp_matches(posttestdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') OR TRY_CAST(posttestdate AS TIMESTAMP) IS NULL) THEN 'bad_timestamp:posttestdate' END,
    CASE WHEN mgr_pretestdate IS NOT NULL AND (NOT regexp_matches(mgr_pretestdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') OR TRY_CAST(mgr_pretestdate AS TIMESTAMP) IS NULL) THEN 'bad_timestamp:mgr_pretestdate' END,
    CASE WHEN mgr_posttestdate IS NOT NULL AND (NOT regexp_matches(mgr_posttestdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$') OR TRY_CAST(mgr_posttestdate AS TIMESTAMP) IS NULL) THEN 'bad_timestamp:mgr_posttestdate' END) AS reason FROM decoded),
b AS (SELECT (row_number() OVER (ORDER BY msg_offset) - 1) // 100 + 1 AS batch, reason IS NULL AS ok FROM checked)
SELECT CAST(batch AS INTEGER) AS batch, count(*) AS messages, count(*) FILTER (WHERE ok) AS valid, count(*) FILTER (WHERE NOT ok) AS rejected,
  CAST(sum(count(*)) OVER (ORDER BY batch) AS BIGINT) AS total
FROM b GROUP BY batch
