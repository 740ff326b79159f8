-- An existing target is returned unchanged.
SELECT staffid, fullname, reg_date, decision, training_type, staff_type, nrc, sex, age, job_role, education, used_smartcare, currently_using, stakeholder_name, facility_name, province_name, district_name, financialyear, "quarters", isocode, pretestdate, pretestscore, posttestdate, posttestscore, mgr_pretestdate, mgr_pretestscore, mgr_posttestdate, mgr_posttestscore, inserted_at, updated_at FROM capacity_building
