"""The training-record extract: registrations joined to lookups and scored tests.

Every registration is kept (left joins); a repeated lookup id or a second test
sitting multiplies its rows, as a relational extract does. Tests are scored
before they are joined, so three columns per sitting are shuffled rather than
twenty; the four test joins share one partitioning on the registration id.
Small lookups are broadcast by the planner when their size is under the
broadcast threshold; otherwise they are sort-merge joined, with adaptive
execution splitting skewed partitions such as a referral hospital's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traintrack import schemas as S
from traintrack.functions import derive as D
from traintrack.operators.joins import growing

# Output date and score column names of each test table.
TEST_OUTPUTS: dict[str, tuple[str, str]] = {
    "pre_test": ("pretestdate", "pretestscore"),
    "post_test": ("posttestdate", "posttestscore"),
    "manager_test": ("mgr_pretestdate", "mgr_pretestscore"),
    "manager_post_test": ("mgr_posttestdate", "mgr_posttestscore"),
}

# Short label of each test table used by reports.
TEST_LABELS: dict[str, str] = {
    "pre_test": "pre",
    "post_test": "post",
    "manager_test": "manager_pre",
    "manager_post_test": "manager_post",
}


def score_sittings(tests: DataFrame, table: str, exact_case: bool = False) -> DataFrame:
    """One row per test row: staffid, its date and its score over the table's items."""
    date_col, score_col = TEST_OUTPUTS[table]
    return tests.select(
        F.col("id").alias(S.KEY),
        F.col("test_date").alias(date_col),
        D.test_score(S.TEST_ITEMS[table], exact_case).alias(score_col),
    )


def registration_projection(
    registration: DataFrame, province: DataFrame, district: DataFrame, facility: DataFrame, stakeholders: DataFrame
) -> DataFrame:
    """Registration attributes with the stored names of their four lookups."""
    r = registration.alias("r")
    joined = (
        r.join(province.alias("pr"), F.col("r.province_id") == F.col("pr.id"), "left")
        .join(district.alias("d"), F.col("r.district_id") == F.col("d.id"), "left")
        .join(facility.alias("f"), F.col("r.facility_id") == F.col("f.id"), "left")
        .join(stakeholders.alias("s"), F.col("r.stakeholder_id") == F.col("s.id"), "left")
    )
    return joined.select(
        F.col("r.id").alias(S.KEY),
        F.col("r.first_name"),
        F.col("r.last_name"),
        F.col("r.reg_date"),
        F.col("r.decision"),
        F.col("r.training_type"),
        F.col("r.staff_type"),
        F.col("r.nrc"),
        F.col("r.sex"),
        F.col("r.age"),
        F.col("r.role").alias("job_role"),
        F.col("r.education"),
        F.col("r.used_smartcare"),
        F.col("r.currently_using"),
        F.col("s.stakeholder_name"),
        F.col("f.facility_name"),
        F.col("pr.province_name"),
        F.col("d.district_name"),
    )


PROJECTION_COLUMNS = [
    S.KEY, "reg_date", "decision", "training_type", "staff_type", "nrc", "sex", "age", "job_role",
    "education", "used_smartcare", "currently_using", "stakeholder_name", "facility_name",
    "province_name", "district_name",
]


def training_records(
    registration: DataFrame,
    province: DataFrame,
    district: DataFrame,
    facility: DataFrame,
    stakeholders: DataFrame,
    pre_test: DataFrame,
    post_test: DataFrame,
    manager_test: DataFrame,
    manager_post_test: DataFrame,
    exact_case: bool = False,
) -> DataFrame:
    """The 28-column training record of every registration and test combination.

    The test joins come first, on the registration id, so that only the
    registration's own columns are shuffled; the small lookups are joined
    afterwards on the map side and their names never cross the network.
    """
    tests = {
        "pre_test": pre_test,
        "post_test": post_test,
        "manager_test": manager_test,
        "manager_post_test": manager_post_test,
    }
    joined = registration.withColumnRenamed("id", S.KEY)
    for table, df in tests.items():
        joined = joined.join(growing(score_sittings(df, table, exact_case)), S.KEY, "left")
    r = joined.alias("r")
    joined = (
        r.join(province.alias("pr"), F.col("r.province_id") == F.col("pr.id"), "left")
        .join(district.alias("d"), F.col("r.district_id") == F.col("d.id"), "left")
        .join(facility.alias("f"), F.col("r.facility_id") == F.col("f.id"), "left")
        .join(stakeholders.alias("s"), F.col("r.stakeholder_id") == F.col("s.id"), "left")
    )
    return joined.select(
        F.col(f"r.{S.KEY}").alias(S.KEY),
        D.full_name(F.col("r.first_name"), F.col("r.last_name")).alias("fullname"),
        *[F.col(f"r.{c}") for c in ["reg_date", "decision", "training_type", "staff_type", "nrc", "sex", "age"]],
        F.col("r.role").alias("job_role"),
        *[F.col(f"r.{c}") for c in ["education", "used_smartcare", "currently_using"]],
        F.col("s.stakeholder_name"),
        F.col("f.facility_name"),
        F.col("pr.province_name"),
        F.col("d.district_name"),
        D.financial_year(F.col("r.reg_date")).alias("financialyear"),
        D.fiscal_quarter(F.col("r.reg_date")).alias("quarters"),
        D.province_code(F.col("pr.province_name")).alias("isocode"),
        *[
            c
            for table, (date_col, score_col) in TEST_OUTPUTS.items()
            for c in (F.col(f"r.{date_col}"), F.coalesce(F.col(f"r.{score_col}"), F.lit(0)).alias(score_col))
        ],
    )


def training_records_from(sources, exact_case: bool = False) -> DataFrame:
    """The extract over a :class:`~traintrack.sources.tables.Sources` folder."""
    return training_records(
        sources.registration,
        sources.province,
        sources.district,
        sources.facility,
        sources.stakeholders,
        sources.pre_test,
        sources.post_test,
        sources.manager_test,
        sources.manager_post_test,
        exact_case=exact_case,
    )


def registrations_with_code(registration: DataFrame, province: DataFrame) -> DataFrame:
    """Registrations with the province code the extract derives (NULL when unknown)."""
    p = province.select(F.col("id").alias("_pid"), D.province_code().alias("isocode"))
    return registration.join(p, registration["province_id"] == p["_pid"], "left").drop("_pid")


def has_pages(sql_text: str) -> bool:
    """Whether a query text has both paging placeholders."""
    return "%(limit)s" in sql_text and "%(offset)s" in sql_text


def custom_extract(spark: SparkSession, tables: dict[str, DataFrame], sql_text: str | None) -> DataFrame | None:
    """Runs a user-supplied extract query over the sources registered as views.

    Returns None for blank text, so that the caller falls back to the built-in
    extract, as a non-blank inline query overrides the query file. A text with
    the paging placeholders ``%(limit)s`` and ``%(offset)s`` gives all of its pages,
    as one query without a limit.
    """
    if sql_text is None or not sql_text.strip():
        return None
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if has_pages(sql_text):
        sql_text = sql_text.replace("%(limit)s", "ALL").replace("%(offset)s", "0")
    return spark.sql(sql_text)
