"""Report jobs over the source tables, the target and their links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traintrack.operators import approx as A
from traintrack.operators import extract as X
from traintrack.operators import identity as I
from traintrack.operators import models as M
from traintrack.operators import people as P
from traintrack.operators import reports as R
from traintrack.plans.common import written
from traintrack.session import run_dir
from traintrack.sources.tables import Sources


def _s(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def _tests(s: Sources) -> dict[str, DataFrame]:
    return {
        "pre_test": s.pre_test,
        "post_test": s.post_test,
        "manager_test": s.manager_test,
        "manager_post_test": s.manager_post_test,
    }


def registrations_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _s(spark, source_dir)
    return R.registrations_by_period(s.registration, s.province)


def period_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _s(spark, source_dir)
    return R.period_rollup(s.registration, s.province)


def province_score_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.province_score_summary(_s(spark, source_dir).capacity_building)


def facility_score_gain(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _s(spark, source_dir)
    return R.facility_score_gain(s.registration, s.facility, s.pre_test, s.post_test)


def top_facilities_by_province(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    s = _s(spark, source_dir)
    return R.top_facilities_by_province(s.registration, s.province, s.facility, k)


def question_item_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.question_item_stats(_tests(_s(spark, source_dir)))


def test_coverage_by_staff_type(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _s(spark, source_dir)
    return R.test_coverage_by_staff_type(s.registration, _tests(s))


def test_retakes(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.test_retakes(_tests(_s(spark, source_dir)))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _s(spark, source_dir)
    lookups = {"province": s.province, "district": s.district, "facility": s.facility, "stakeholders": s.stakeholders}
    return R.orphan_references(s.registration, lookups, _tests(s))


def province_name_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _s(spark, source_dir)
    return R.province_name_audit(s.province, s.registration)


def duplicate_nrc(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.duplicate_nrc(_s(spark, source_dir).registration)


def tests_before_registration(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _s(spark, source_dir)
    return R.tests_before_registration(s.registration, _tests(s))


def manager_tests_non_managers(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _s(spark, source_dir)
    return R.manager_tests_non_managers(s.registration, s.manager_test, s.manager_post_test)


def monthly_cumulative_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _s(spark, source_dir)
    return R.monthly_cumulative_registrations(s.registration, s.province)


def staff_gain_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.staff_gain_rank(_s(spark, source_dir).capacity_building)


def training_type_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.training_type_pivot(_s(spark, source_dir).registration)


def records_system_usage_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _s(spark, source_dir)
    return R.records_system_usage_by_district(s.registration, s.district)


def decision_status_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _s(spark, source_dir)
    return R.decision_status_by_province(s.registration, s.province)


def facility_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _s(spark, source_dir)
    return R.facility_name_conflicts(s.facility, s.registration)


def test_score_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _s(spark, source_dir)
    return R.test_score_distribution(s.registration, _tests(s))


def posttest_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.posttest_regression(_s(spark, source_dir).capacity_building)


def approx_distinct_people(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_distinct_people(_s(spark, source_dir).registration)


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_gain_quartiles(_s(spark, source_dir).capacity_building)


def approx_top_facilities(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    return A.heavy_facilities(_s(spark, source_dir).registration, share)


def stratified_sample(spark: SparkSession, source_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    s = _s(spark, source_dir)
    return A.stratified_sample(s.registration, s.province, fraction, seed)


def staff_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.identity_clusters(_s(spark, source_dir).registration)


def person_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current record per trained person, from all their registrations."""
    s = _s(spark, source_dir)
    return P.person_register(s.registration, I.identity_clusters(s.registration), s.post_test)


def near_duplicate_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.near_duplicate_names(_s(spark, source_dir).registration)


def answer_pattern_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _s(spark, source_dir)
    return M.answer_pattern_anomalies(s.registration, _tests(s))


def facility_kmeans(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    s = _s(spark, source_dir)
    return M.facility_kmeans(M.facility_profiles(s.registration, s.pre_test, s.post_test), k)


def pass_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _s(spark, source_dir)
    return M.pass_classifier(s.registration, s.pre_test, s.post_test, s.facility, s.district)


def decision_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _s(spark, source_dir)
    return M.decision_classifier(s.registration, s.facility, s.stakeholders)


def item_response_calibration(spark: SparkSession, source_dir: str, rounds: int = 12) -> DataFrame:
    """Item difficulties and trainee abilities, fitted jointly, in logits around the mean difficulty.

    One row per item (test, item, responses, p_correct, difficulty) and one per
    trainee (staffid, ability). ``converged`` is false if the estimates were still
    moving after ``rounds``.
    """
    items, abilities, converged = M.rasch_calibration(M.responses(_tests(_s(spark, source_dir))), rounds)
    trainees = abilities.select(F.col("person").alias("staffid"), "ability")
    return items.unionByName(trainees, allowMissingColumns=True).withColumn("converged", F.lit(converged))


def province_training_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations per province code and year that sat the pre-test, the post-test, and passed it."""
    return R.province_training_funnel(X.training_records_from(_s(spark, source_dir)))


def repeat_training_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of the last post-test score is left at a person's next pre-test."""
    s = _s(spark, source_dir)
    people = written(R.dated_people(s.registration), f"{run_dir(spark, 'repeat_training_retention')}/people")
    return R.repeat_training_retention(people, s.pre_test, s.post_test)
