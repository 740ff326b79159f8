"""Approximate counts, quantiles, heavy hitters and a repeatable stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traintrack.functions import derive as D
from traintrack.operators import extract as X

def rows() -> F.Column:
    """Row count aggregate."""
    return F.count(F.lit(1))


def approx_distinct_people(registration: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact registrations and a HyperLogLog++ estimate of distinct national ids per facility."""
    r = registration.withColumn("_nrc", D.nrc_digits())
    return r.groupBy("facility_id").agg(
        rows().alias("registrations"),
        F.approx_count_distinct("_nrc", relative_sd).cast("double").alias("distinct_estimate"),
    )


def approx_gain_quartiles(target: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of the post-minus-pre score gain per province code, from mergeable sketches."""
    both = (
        F.col("pretestdate").isNotNull() & F.col("posttestdate").isNotNull()
        & F.col("pretestscore").isNotNull() & F.col("posttestscore").isNotNull()
    )
    g = target.filter(both).withColumn("gain", (F.col("posttestscore") - F.col("pretestscore")).cast("int"))
    q = g.groupBy("isocode").agg(
        rows().alias("n"), F.percentile_approx("gain", [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return q.select("isocode", "n", *[F.col("_q")[i].cast("int").alias(f"q{p}") for i, p in enumerate((25, 50, 75))])


def heavy_facilities(registration: DataFrame, share: float = 0.01) -> DataFrame:
    """Facilities holding at least ``share`` of registrations with a known facility.

    One partially aggregated pass counts every facility; the total is the sum
    of those counts, taken from the small aggregated table. The counts are
    exact, well within any approximation bound.
    """
    counts = registration.filter(F.col("facility_id").isNotNull()).groupBy("facility_id").agg(rows().alias("_c"))
    counts = counts.checkpoint(eager=True)
    total = counts.agg(F.sum("_c").alias("t")).first()["t"] or 0
    return counts.filter(F.col("_c") >= F.lit(share * total)).select(
        "facility_id", F.col("_c").cast("double").alias("est_registrations")
    )


def uniform_from_key(key: str, seed: int) -> F.Column:
    """A number in [0, 1) fixed by the key and seed, independent of partitioning."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_sample(registration: DataFrame, province: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each registration chosen with probability ``fraction``; the same seed gives the same sample."""
    r = X.registrations_with_code(registration, province)
    return r.filter(uniform_from_key("id", seed) < fraction).select(F.col("id").alias("staffid"), "isocode")
