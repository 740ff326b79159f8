"""Reports over registrations, tests and the target.

Counts are grouped with map-side partial aggregation, so a facility or key
holding a large share of rows is combined before the shuffle. Rankings are
taken over already aggregated tables, never over raw rows of one hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traintrack import schemas as S
from traintrack.functions import derive as D
from traintrack.operators import extract as X
from traintrack.operators import history as H
from traintrack.operators.joins import growing


def rows() -> F.Column:
    """Row count aggregate."""
    return F.count(F.lit(1))


def with_period(registrations: DataFrame) -> DataFrame:
    return registrations.withColumn("financialyear", D.financial_year()).withColumn("quarters", D.fiscal_quarter())


def registrations_by_period(registration: DataFrame, province: DataFrame) -> DataFrame:
    r = with_period(X.registrations_with_code(registration, province))
    return r.groupBy("financialyear", "quarters", "isocode").agg(rows().alias("registrations"))


def period_rollup(registration: DataFrame, province: DataFrame) -> DataFrame:
    """Counts per (year, quarter, code), per (year, quarter), per year and overall, with their level."""
    r = with_period(X.registrations_with_code(registration, province))
    level = F.grouping("financialyear") + F.grouping("quarters") + F.grouping("isocode")
    return r.rollup("financialyear", "quarters", "isocode").agg(
        level.cast("int").alias("level"), rows().alias("registrations")
    ).select("financialyear", "quarters", "isocode", "level", "registrations")


def _with_gain(target: DataFrame) -> DataFrame:
    both = (
        F.col("pretestdate").isNotNull()
        & F.col("posttestdate").isNotNull()
        & F.col("pretestscore").isNotNull()
        & F.col("posttestscore").isNotNull()
    )
    return target.filter(both).withColumn("gain", (F.col("posttestscore") - F.col("pretestscore")).cast("int"))


def province_score_summary(target: DataFrame) -> DataFrame:
    pre = F.col("pretestdate").isNotNull()
    post = F.col("posttestdate").isNotNull()
    return target.groupBy("isocode", "financialyear").agg(
        rows().alias("staff"),
        F.count(F.when(pre, 1)).alias("pre_taken"),
        F.count(F.when(post, 1)).alias("post_taken"),
        F.avg(F.when(pre, F.col("pretestscore"))).alias("avg_pre"),
        F.avg(F.when(post, F.col("posttestscore"))).alias("avg_post"),
        F.avg(F.when(pre & post, F.col("posttestscore") - F.col("pretestscore"))).alias("avg_gain"),
    )


def _sittings_per_id(tests: DataFrame, table: str) -> DataFrame:
    """Sittings and total score per registration id, aggregated before any join."""
    _, score = X.TEST_OUTPUTS[table]
    scored = X.score_sittings(tests, table)
    return scored.groupBy(F.col(S.KEY).alias("id")).agg(rows().alias("_n"), F.sum(score).alias("_s"))


def facility_score_gain(registration: DataFrame, facility: DataFrame, pre_test: DataFrame, post_test: DataFrame) -> DataFrame:
    pre = _sittings_per_id(pre_test, "pre_test").withColumnsRenamed({"_n": "_pre_n", "_s": "_pre_s"})
    post = _sittings_per_id(post_test, "post_test").withColumnsRenamed({"_n": "_post_n", "_s": "_post_s"})
    r = registration.select("id", "facility_id").join(growing(pre), "id", "left").join(growing(post), "id", "left")
    agg = r.groupBy("facility_id").agg(
        rows().alias("registrations"),
        F.coalesce(F.sum("_pre_n"), F.lit(0)).alias("pre_sittings"),
        F.sum("_pre_s").alias("_pre_s"),
        F.coalesce(F.sum("_post_n"), F.lit(0)).alias("post_sittings"),
        F.sum("_post_s").alias("_post_s"),
    )
    avg_pre = F.when(F.col("pre_sittings") > 0, F.col("_pre_s") / F.col("pre_sittings"))
    avg_post = F.when(F.col("post_sittings") > 0, F.col("_post_s") / F.col("post_sittings"))
    names = facility.select(F.col("id").alias("facility_id"), "facility_name")
    return agg.join(names, "facility_id", "left").select(
        "facility_id",
        "facility_name",
        "registrations",
        "pre_sittings",
        avg_pre.cast("double").alias("avg_pre"),
        "post_sittings",
        avg_post.cast("double").alias("avg_post"),
        (avg_post - avg_pre).cast("double").alias("gain"),
    )


def top_facilities_by_province(registration: DataFrame, province: DataFrame, facility: DataFrame, k: int = 5) -> DataFrame:
    r = X.registrations_with_code(registration.filter(F.col("facility_id").isNotNull()), province)
    counts = r.groupBy("isocode", "facility_id").agg(rows().alias("registrations"))
    w = Window.partitionBy("isocode").orderBy(F.col("registrations").desc(), F.col("facility_id").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    names = facility.select(F.col("id").alias("facility_id"), "facility_name")
    return top.join(names, "facility_id", "left").select(
        "isocode", F.col("rank").cast("int").alias("rank"), "facility_id", "facility_name", "registrations"
    )


def question_item_stats(tests: dict[str, DataFrame]) -> DataFrame:
    """Per test and item: sittings, answered, correct and the correct share, one pass per table."""
    parts = []
    for table, df in tests.items():
        n = S.TEST_ITEMS[table]
        aggs = [rows().alias("sittings")]
        for i in range(1, n + 1):
            aggs.append(F.count(f"answer_{i}").alias(f"a{i}"))
            aggs.append(F.sum(D.same_answer(f"question_{i}", f"answer_{i}").cast("bigint")).alias(f"c{i}"))
        one = df.agg(*aggs)
        stacked = ", ".join(f"{i}, a{i}, c{i}" for i in range(1, n + 1))
        items = one.selectExpr("sittings", f"stack({n}, {stacked}) AS (item, answered, correct)")
        parts.append(
            items.select(
                F.lit(X.TEST_LABELS[table]).alias("test"),
                F.col("item").cast("int").alias("item"),
                "sittings",
                "answered",
                F.coalesce(F.col("correct"), F.lit(0)).cast("bigint").alias("correct"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("share_correct", F.when(F.col("sittings") > 0, F.col("correct") / F.col("sittings")))


def _ids(tests: DataFrame, flag: str) -> DataFrame:
    return tests.select("id").distinct().withColumn(flag, F.lit(1))


def test_coverage_by_staff_type(registration: DataFrame, tests: dict[str, DataFrame]) -> DataFrame:
    flags = {"pre_test": "with_pre", "post_test": "with_post", "manager_test": "with_mgr_pre", "manager_post_test": "with_mgr_post"}
    r = registration.select("id", "staff_type")
    for table, flag in flags.items():
        r = r.join(growing(_ids(tests[table], flag)), "id", "left")
    return r.groupBy("staff_type").agg(
        rows().alias("registrations"), *[F.count(flag).alias(flag) for flag in flags.values()]
    )


def test_retakes(tests: dict[str, DataFrame]) -> DataFrame:
    """Ids with two or more rows in a test table; exact repeats counted in two steps."""
    parts = []
    for table, df in tests.items():
        per_row = df.groupBy(*df.columns).agg(rows().alias("_n"))
        per_id = per_row.groupBy("id").agg(
            F.sum("_n").alias("sittings"),
            rows().alias("distinct_rows"),
            F.min("test_date").alias("first_date"),
            F.max("test_date").alias("last_date"),
        )
        parts.append(
            per_id.filter(F.col("sittings") >= 2).select(
                F.lit(X.TEST_LABELS[table]).alias("test"), F.col("id").alias(S.KEY),
                "sittings", "distinct_rows", "first_date", "last_date",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_references(
    registration: DataFrame, lookups: dict[str, DataFrame], tests: dict[str, DataFrame]
) -> DataFrame:
    """Non-NULL reference values that match no row, with the rows holding them."""
    parts = []
    refs = {"province_id": "province", "district_id": "district", "facility_id": "facility", "stakeholder_id": "stakeholders"}
    for column, table in refs.items():
        held = registration.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("ref_id")).agg(rows().alias("rows"))
        keys = lookups[table].select(F.col("id").alias("ref_id"))
        parts.append(held.join(keys, "ref_id", "left_anti").select(F.lit(f"registration.{column}").alias("relation"), "ref_id", "rows"))
    reg_ids = registration.select(F.col("id").alias("ref_id"))
    for table, df in tests.items():
        held = df.groupBy(F.col("id").alias("ref_id")).agg(rows().alias("rows"))
        parts.append(held.join(growing(reg_ids), "ref_id", "left_anti").select(F.lit(f"{table}.id").alias("relation"), "ref_id", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def province_name_audit(province: DataFrame, registration: DataFrame) -> DataFrame:
    counts = registration.groupBy(F.col("province_id").alias("id")).agg(rows().alias("_n"))
    return province.join(counts, "id", "left").select(
        "id", "province_name", D.province_code().alias("isocode"), F.coalesce(F.col("_n"), F.lit(0)).alias("registrations")
    )


def duplicate_nrc(registration: DataFrame) -> DataFrame:
    r = registration.withColumn("nrc_digits", D.nrc_digits()).filter(F.col("nrc_digits").isNotNull())
    g = r.groupBy("nrc_digits").agg(
        rows().alias("registrations"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min("reg_date").alias("first_reg_date"),
        F.max("reg_date").alias("last_reg_date"),
    )
    return g.filter(F.col("registrations") >= 2)


def _labelled_sittings(tests: dict[str, DataFrame], scored: bool = False) -> DataFrame:
    parts = []
    for table, df in tests.items():
        cols = [F.lit(X.TEST_LABELS[table]).alias("test"), F.col("id"), F.col("test_date")]
        if scored:
            cols.append(D.test_score(S.TEST_ITEMS[table]).alias("score"))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tests_before_registration(registration: DataFrame, tests: dict[str, DataFrame]) -> DataFrame:
    sittings = _labelled_sittings(tests).filter(F.col("test_date").isNotNull())
    reg = registration.filter(F.col("reg_date").isNotNull()).select("id", "reg_date")
    j = sittings.join(growing(reg), "id").filter(F.col("test_date") < F.col("reg_date"))
    days = F.floor(F.expr("timestampdiff(SECOND, test_date, reg_date)") / 86400).cast("int")
    return j.select("test", F.col("id").alias(S.KEY), "reg_date", "test_date", days.alias("days_before"))


def manager_tests_non_managers(registration: DataFrame, manager_test: DataFrame, manager_post_test: DataFrame) -> DataFrame:
    non_managers = registration.filter(~D.is_manager()).select("id", "staff_type")
    parts = []
    for label, df in (("manager_pre", manager_test), ("manager_post", manager_post_test)):
        per_id = df.groupBy("id").agg(rows().alias("sittings"))
        parts.append(
            per_id.join(growing(non_managers), "id").select(F.lit(label).alias("test"), F.col("id").alias(S.KEY), "staff_type", "sittings")
        )
    return parts[0].unionByName(parts[1])


def monthly_cumulative_registrations(registration: DataFrame, province: DataFrame) -> DataFrame:
    r = X.registrations_with_code(registration.filter(F.col("reg_date").isNotNull()), province)
    monthly = r.groupBy("isocode", F.trunc(F.col("reg_date").cast("date"), "month").alias("month")).agg(rows().alias("registrations"))
    w = Window.partitionBy("isocode").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative", F.sum("registrations").over(w))


def staff_gain_rank(target: DataFrame) -> DataFrame:
    """Dense rank of gain within facility name, from the small table of distinct (facility, gain)."""
    g = _with_gain(target).select(S.KEY, "facility_name", "gain")
    levels = g.groupBy("facility_name", "gain").agg(rows().alias("_n"))
    w = Window.partitionBy("facility_name").orderBy(F.col("gain").desc())
    ranks = levels.select(
        F.col("facility_name").alias("_f"), F.col("gain").alias("_g"), F.dense_rank().over(w).cast("int").alias("gain_rank")
    )
    cond = g["facility_name"].eqNullSafe(ranks["_f"]) & (g["gain"] == ranks["_g"])
    return g.join(ranks, cond).select(S.KEY, "facility_name", "gain", "gain_rank")


def training_type_pivot(registration: DataFrame) -> DataFrame:
    fy24 = D.financial_year() == F.lit(D.FY_LABELS[0])
    return registration.groupBy("training_type").agg(
        F.count(F.when(fy24, 1)).alias("fy_2024"),
        F.count(F.when(~fy24, 1)).alias("fy_2025"),
        rows().alias("total"),
    )


def records_system_usage_by_district(registration: DataFrame, district: DataFrame) -> DataFrame:
    g = registration.groupBy("district_id").agg(
        rows().alias("registrations"),
        F.count(F.when(D.is_yes("used_smartcare"), 1)).alias("used_yes"),
        F.count(F.when(D.is_yes("currently_using"), 1)).alias("currently_yes"),
    )
    names = district.select(F.col("id").alias("district_id"), "district_name")
    return g.join(names, "district_id", "left").select(
        "district_id", "district_name", "registrations", "used_yes", "currently_yes",
        (F.col("used_yes") / F.col("registrations")).alias("share_used"),
        (F.col("currently_yes") / F.col("registrations")).alias("share_current"),
    )


def decision_status_by_province(registration: DataFrame, province: DataFrame) -> DataFrame:
    r = X.registrations_with_code(registration, province)
    return r.groupBy("isocode", F.lower(F.trim("decision")).alias("decision_norm")).agg(rows().alias("registrations"))


def facility_name_conflicts(facility: DataFrame, registration: DataFrame) -> DataFrame:
    f = facility.filter(F.col("facility_name").isNotNull()).withColumn("name_norm", D.fold_spaces("facility_name"))
    counts = registration.filter(F.col("facility_id").isNotNull()).groupBy(F.col("facility_id").alias("id")).agg(rows().alias("_n"))
    g = f.join(counts, "id", "left").groupBy("name_norm").agg(
        rows().alias("facilities"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("registrations"),
    )
    return g.filter(F.col("facilities") >= 2)


def test_score_distribution(registration: DataFrame, tests: dict[str, DataFrame]) -> DataFrame:
    scored = _labelled_sittings(tests, scored=True)
    per = scored.groupBy("test", "id", "score").agg(rows().alias("_n"))
    reg = registration.select("id", D.financial_year().alias("financialyear"))
    return per.join(growing(reg), "id").groupBy("test", "financialyear", F.col("score").cast("int").alias("score")).agg(
        F.sum("_n").alias("sittings")
    )


def posttest_regression(target: DataFrame) -> DataFrame:
    """Least-squares line of post-test on pre-test score per staff type, from one aggregation."""
    g = _with_gain(target)
    x, y = F.col("pretestscore").cast("double"), F.col("posttestscore").cast("double")
    agg = g.groupBy("staff_type").agg(
        rows().alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.corr(x, y).alias("_r"),
    )
    fit = agg.filter((F.col("n") >= 2) & (F.col("_vx") > 0))
    return fit.select(
        "staff_type", "n", "intercept", "slope",
        F.when(F.col("_vy") > 0, F.col("_r") * F.col("_r")).cast("double").alias("r2"),
    )


def province_training_funnel(records: DataFrame) -> DataFrame:
    """Per province code and financial year: registrations, and how many sat and passed each stage.

    Counted once per registration, however many test rows the extract joined to it.
    """
    per_reg = records.groupBy(S.KEY, "isocode", "financialyear").agg(
        F.max(F.col("pretestdate").isNotNull().cast("int")).alias("_pre"),
        F.max(F.col("posttestdate").isNotNull().cast("int")).alias("_post"),
        F.max((F.col("posttestdate").isNotNull() & (F.col("posttestscore") >= 8)).cast("int")).alias("_pass"),
    )
    return per_reg.groupBy("isocode", "financialyear").agg(
        rows().alias("registrations"),
        F.sum("_pre").cast("bigint").alias("with_pre"),
        F.sum("_post").cast("bigint").alias("with_post"),
        F.sum("_pass").cast("bigint").alias("passed_post"),
    )


def repeat_training_retention(people: DataFrame, pre_test: DataFrame, post_test: DataFrame) -> DataFrame:
    """Each registration that follows another of the same person, with the score kept since the last post-test.

    ``people`` comes from :func:`dated_people`, stored. A registration's score is its
    best sitting, NULL without one.
    """
    follows = H.with_previous(people, "nrc_digits", ["reg_date", "id"], F.to_date("reg_date"), "visit")
    pairs = follows.filter("previous is not null").select(
        F.col("id").alias("staffid"),
        F.col("previous.id").alias("previous_staffid"),
        F.timestamp_diff("DAY", F.col("previous.reg_date"), F.col("reg_date")).cast("int").alias("days_between"),
    )

    def best(test: DataFrame, table: str, key: str, score: str) -> DataFrame:
        return test.groupBy(F.col("id").alias(key)).agg(F.max(D.test_score(S.TEST_ITEMS[table])).alias(score))

    before = growing(best(post_test, "post_test", "previous_staffid", "previous_posttest"))
    now = growing(best(pre_test, "pre_test", "staffid", "pretest"))
    scored = pairs.join(before, "previous_staffid", "left").join(now, "staffid", "left")
    change = (F.col("pretest") - F.col("previous_posttest")).alias("change")
    return scored.select("staffid", "previous_staffid", "days_between", "previous_posttest", "pretest", change)


def dated_people(registration: DataFrame) -> DataFrame:
    """Registrations with a date and a national id: the id's digits tell who it is, however it was typed."""
    who = registration.select("id", "reg_date", D.nrc_digits().alias("nrc_digits"), F.struct("id", "reg_date").alias("visit"))
    return who.filter("nrc_digits is not null and reg_date is not null")
