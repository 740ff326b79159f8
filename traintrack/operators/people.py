"""Person-level results: the register of trained people, and training results released without telling who is who."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traintrack import schemas as S
from traintrack.functions import derive as D
from traintrack.operators import extract as X
from traintrack.operators.joins import growing

# Personal attributes of a release, in the order in which they are kept: the last ones are hidden first.
ATTRIBUTES = ["financialyear", "isocode", "sex", "age_band", "job_role", "education"]


def trimmed(text: Column) -> Column:
    """The text without outer spaces and tabs."""
    return F.btrim(text, F.lit(" \t"))


def person_register(registration: DataFrame, clusters: DataFrame, post_test: DataFrame) -> DataFrame:
    """One row per person, each attribute from the person's latest registration that has a value there.

    ``clusters`` gives the ``cluster_id`` of every registration as ``staffid``. Blank
    text is no value; registrations without a date are the oldest. Every aggregate
    combines map-side, so a person with very many registrations costs one row per map task.
    """
    best = X.score_sittings(post_test, "post_test").groupBy(S.KEY).agg(F.max("posttestscore").alias("score"))
    who = clusters.select(S.KEY, F.col("cluster_id").alias("person_id"))
    known = registration.withColumnRenamed("id", S.KEY).join(growing(who), S.KEY).join(growing(best), S.KEY, "left")
    place = F.struct("reg_date", S.KEY)

    def latest(value: Column, name: str) -> Column:
        filled = F.length(trimmed(value.cast("string"))) > 0
        return F.max_by(value, F.when(filled, place)).alias(name)

    training = F.lower(trimmed(F.col("training_type")))
    return known.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.min("reg_date").alias("first_date"),
        F.max("reg_date").alias("last_date"),
        latest(D.full_name(), "fullname"),
        latest(D.nrc_digits(), "nrc_digits"),
        latest(F.col("sex"), "sex"),
        latest(F.col("age"), "age"),
        latest(F.col("role"), "job_role"),
        latest(F.col("education"), "education"),
        latest(F.col("facility_id"), "facility_id"),
        F.count_distinct(F.when(training != "", training)).alias("trainings"),
        F.max("score").alias("best_posttest"),
    )


def release_attributes() -> Column:
    """A target row's personal attributes, evenly written, with the age in bands of ten years."""
    age = F.trim("age")
    decade = F.floor(F.when(age.rlike(r"^[0-9]{1,3}\z"), age).cast("int") / 10) * 10
    band = F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string"))
    plain = {c: F.lower(F.trim(c)) for c in ("sex", "job_role", "education")} | {"age_band": band}
    return F.struct(*[plain.get(c, F.col(c)).alias(c) for c in ATTRIBUTES])


def shown_attributes(attributes: str, hidden: Column | int) -> Column:
    """The attributes with the last ``hidden`` of them NULL."""
    n = F.lit(hidden) if isinstance(hidden, int) else hidden
    fields = [F.when(n < len(ATTRIBUTES) - i, F.col(f"{attributes}.{c}")).alias(c) for i, c in enumerate(ATTRIBUTES)]
    return F.struct(*fields)


def hiding_levels(people: DataFrame, k: int, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(attributes, hidden): how many attributes each combination must hide to be shared by ``k`` people or more.

    ``people`` holds each (attributes, person) once. Rows alike in every attribute
    are always released together, so the rounds run over combinations of attributes
    and never over rows. Combinations that stay too rare even with everything hidden
    are left out. ``store`` writes a table under a name and reads it back.
    """
    left, levels = people, None
    for hidden in range(len(ATTRIBUTES) + 1):
        shown = left.withColumn("shown", shown_attributes("attributes", hidden))
        groups = shown.groupBy("shown").agg(F.count_distinct("person").alias("n"))
        common = groups.filter(F.col("n") >= k).select("shown", F.lit(True).alias("common"))
        judged = store(shown.join(common, "shown", "left").select("attributes", "person", "common"), f"round_{hidden}")
        released = judged.filter("common").select("attributes", F.lit(hidden).alias("hidden")).distinct()
        levels = released if levels is None else levels.unionByName(released)
        left = judged.filter("common is null").drop("common")
    return levels


def anonymous_release(target: DataFrame, k: int, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Test results with as many personal attributes as at least ``k`` people share; other rows are withheld.

    A person is a national id's digits; a row without any is a person of its own.
    """
    digits = D.nrc_digits()
    person = F.struct(digits.alias("digits"), F.when(digits.isNull(), F.col(S.KEY)).alias(S.KEY))
    scores = [F.when(F.col(f"{t}date").isNotNull(), F.col(f"{t}score")).alias(f"{t}score") for t in ("pretest", "posttest")]
    rows = target.select(release_attributes().alias("attributes"), person.alias("person"), *scores)
    levels = hiding_levels(store(rows.select("attributes", "person").distinct(), "people"), k, store)
    released = rows.join(levels, "attributes").withColumn("shown", shown_attributes("attributes", F.col("hidden")))
    return released.select("shown.*", "hidden", "pretestscore", "posttestscore")
