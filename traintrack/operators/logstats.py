"""Statistics of message logs: offsets, lateness, versions, parse outcomes and key drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traintrack import schemas as S
from traintrack.functions import messages as M

OUTCOMES = ["unparsable", "null_key", "bad_timestamp", "too_wide", "valid"]


def offset_summary(log: DataFrame) -> DataFrame:
    """Per partition: count, offset range, missing offsets and time range."""
    agg = log.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.min("msg_timestamp").alias("first_time"),
        F.max("msg_timestamp").alias("last_time"),
    )
    return agg.select(
        "msg_partition",
        "messages",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "first_time",
        "last_time",
    )


def late_messages(log: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Messages stamped earlier than some message before them in their partition.

    A running maximum over a whole partition of the log would run in one task.
    Instead offsets are cut into fixed blocks: each block's running maximum is
    computed in its own task, and the maximum of all earlier blocks comes from
    a small table with one row per block.
    """
    rows = log.select("msg_partition", "msg_offset", "msg_timestamp", F.floor(F.col("msg_offset") / block).alias("_blk"))
    per_block = rows.groupBy("msg_partition", "_blk").agg(F.max("msg_timestamp").alias("_bmax"))
    earlier_blocks = Window.partitionBy("msg_partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("msg_partition", "_blk", F.max("_bmax").over(earlier_blocks).alias("_carry"))
    earlier_rows = Window.partitionBy("msg_partition", "_blk").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_prior", F.max("msg_timestamp").over(earlier_rows))
    joined = within.join(carried, ["msg_partition", "_blk"], "left")
    prior_max = F.greatest(F.col("_prior"), F.col("_carry"))
    return joined.select(
        "msg_partition",
        "msg_offset",
        "msg_timestamp",
        prior_max.alias("prior_max"),
    ).filter(F.col("msg_timestamp") < F.col("prior_max")).select(
        "msg_partition",
        "msg_offset",
        "msg_timestamp",
        "prior_max",
        F.expr("timestampdiff(SECOND, msg_timestamp, prior_max)").cast("bigint").alias("lag_seconds"),
    )


def version_history(curated: DataFrame) -> DataFrame:
    """Per staffid: versions, distinct payloads, offset and time ranges.

    Grouped first by (staffid, payload) and then by staffid, so a key with very
    many versions is combined map-side at both steps.
    """
    keyed = curated.filter(F.col(S.KEY).isNotNull())
    per_value = keyed.groupBy(S.KEY, "value").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("msg_offset").alias("_lo"),
        F.max("msg_offset").alias("_hi"),
        F.min("msg_timestamp").alias("_t0"),
        F.max("msg_timestamp").alias("_t1"),
    )
    return per_value.groupBy(S.KEY).agg(
        F.sum("_n").alias("versions"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("_lo").alias("first_offset"),
        F.max("_hi").alias("last_offset"),
        F.min("_t0").alias("first_time"),
        F.max("_t1").alias("last_time"),
    )


def parse_quality(outcomes: DataFrame) -> DataFrame:
    """Counts per outcome, all five outcomes present, from one aggregation pass."""
    sums = outcomes.agg(*[F.sum((F.col("outcome") == o).cast("bigint")).alias(o) for o in OUTCOMES])
    stacked = ", ".join(f"'{o}', coalesce(`{o}`, 0L)" for o in OUTCOMES)
    return sums.selectExpr(f"stack({len(OUTCOMES)}, {stacked}) AS (outcome, messages)")


def schema_drift(log: DataFrame) -> DataFrame:
    """Top-level members beyond the record schema, and record fields left out, with message counts."""
    objs = log.select("value", M.parse_json("value").alias("_v")).filter(M.is_object(F.col("_v")))
    keys = objs.select(F.array_distinct(F.json_object_keys("value")).alias("_k"))
    known = F.array(*[F.lit(c) for c in S.RECORD_COLUMNS])
    unknown = (
        keys.select(F.explode(F.array_except("_k", known)).alias("member"))
        .groupBy("member")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select("member", F.lit("unknown").alias("kind"), "messages")
    )
    lacking = keys.agg(
        *[F.sum(F.when(F.array_contains("_k", c), 0).otherwise(1)).cast("bigint").alias(c) for c in S.RECORD_COLUMNS]
    )
    stacked = ", ".join(f"'{c}', coalesce(`{c}`, 0L)" for c in S.RECORD_COLUMNS)
    missing = (
        lacking.selectExpr(f"stack({len(S.RECORD_COLUMNS)}, {stacked}) AS (member, messages)")
        .filter(F.col("messages") > 0)
        .select("member", F.lit("missing").alias("kind"), "messages")
    )
    return unknown.unionByName(missing)
