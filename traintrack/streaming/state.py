"""Running state over a log stream: latest valid records, hourly counts, rejects, first payloads, period counts,
overdue post-tests.

Aggregating queries run in update mode; each micro-batch's changed rows are
appended, tagged with the batch id, to an update folder. The current state is
the newest row per key, so a replayed batch only repeats rows it already wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from traintrack import schemas as S
from traintrack.functions import derive as D
from traintrack.functions import messages as M
from traintrack.operators import decode as C
from traintrack.operators.joins import growing


def append_updates(path: str):
    """``foreachBatch`` function appending the changed rows of a batch, tagged with its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return write


def current_state(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Newest appended row per key."""
    updates = spark.read.parquet(path)
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col("_batch").desc())
    return updates.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", "_batch")


def latest_valid_state(raw_stream: DataFrame) -> DataFrame:
    """Per staffid, the valid version with the highest offset seen so far.

    The maximum of (offset, record) is a commutative, associative state, so a
    version arriving late with a lower offset never replaces a higher one.
    """
    checked = C.validated(C.curate(raw_stream)).filter(F.col("valid"))
    record = F.struct(F.col("msg_offset"), *[F.col(c) for c in S.RECORD_COLUMNS[1:]])
    return checked.groupBy(S.KEY).agg(F.max(record).alias("_r"))


def expand_latest(state: DataFrame) -> DataFrame:
    return state.select(F.col("_r.msg_offset").alias("msg_offset"), S.KEY, *[F.col(f"_r.{c}").alias(c) for c in S.RECORD_COLUMNS[1:]])


def hourly_counts(raw_stream: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Messages and decodable messages per hour of msg_timestamp, late ones tolerated up to ``lateness``.

    Watermarks need a zoned timestamp. The zone-less time is turned into the
    instant with the same UTC wall time by plain arithmetic on microseconds,
    and the window bounds are turned back the same way, so the hours do not
    depend on the session's time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def to_ntz(instant: F.Column) -> F.Column:
        return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)

    decodable = M.is_object(M.parse_json("value")).cast("bigint")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("msg_timestamp"))
    return (
        raw_stream.withColumn("_event", F.timestamp_micros(micros))
        .withWatermark("_event", lateness)
        .groupBy(F.window("_event", "1 hour"))
        .agg(F.count(F.lit(1)).alias("messages"), F.sum(decodable).alias("decodable"))
        .select(
            to_ntz(F.col("window.start")).alias("window_start"),
            to_ntz(F.col("window.end")).alias("window_end"),
            "messages",
            "decodable",
        )
    )


def plain_hourly_counts(log: DataFrame) -> DataFrame:
    """Messages and decodable messages per hour of msg_timestamp, for a batch of the log."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("msg_timestamp"))
    hour_us = 3_600_000_000
    start = F.timestamp_add("MICROSECOND", F.floor(micros / hour_us) * hour_us, epoch)
    decodable = M.is_object(M.parse_json("value")).cast("bigint")
    return (
        log.groupBy(start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("messages"), F.sum(decodable).alias("decodable"))
        .select("window_start", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"), "messages", "decodable")
    )


def quarantined(raw_stream: DataFrame) -> DataFrame:
    """Messages that cannot be loaded, with 'unparsable' or the first failed check as reason."""
    parsed = raw_stream.select("msg_offset", "msg_timestamp", "value", M.parse_json("value").alias("_v"))
    v = F.col("_v")
    rows = C._once(parsed, ["msg_offset", "msg_timestamp", "value"], [M.is_object(v).alias("_obj"), *M.decoded_fields(v)])
    reason = F.when(~F.col("_obj"), F.lit("unparsable")).otherwise(M.rejection_reason())
    return rows.select("msg_offset", "msg_timestamp", "value", reason.alias("reason")).filter(F.col("reason").isNotNull())


def first_payloads(raw_stream: DataFrame) -> DataFrame:
    """Per digest of a non-NULL payload, its message with the lowest offset seen so far.

    The minimum does not depend on how the log is cut into batches, and copies
    of one payload are combined before they are shuffled.
    """
    keyed = raw_stream.filter(F.col("value").isNotNull()).withColumn("_digest", F.sha2(F.col("value"), 256))
    return keyed.groupBy("_digest").agg(F.min(F.struct("msg_offset", "msg_timestamp", "value")).alias("_first"))


def expand_first(updates: DataFrame) -> DataFrame:
    """The first message of each payload from all updates written."""
    return updates.groupBy("_digest").agg(F.min("_first").alias("_first")).select("_first.*")


def period_versions(raw_stream: DataFrame) -> DataFrame:
    """Messages per (financialyear, quarters, staffid); staff per period are the keys of each period."""
    decoded = C.curate(raw_stream).filter(F.col(S.KEY).isNotNull())
    return decoded.groupBy("financialyear", "quarters", S.KEY).agg(F.count(F.lit(1)).alias("versions"))


def period_counts(versions: DataFrame) -> DataFrame:
    return versions.groupBy("financialyear", "quarters").agg(
        F.sum("versions").alias("messages"), F.count(F.lit(1)).alias("staff")
    )


def unanswered_pretests(pre_test: DataFrame, post_test: DataFrame, days: int) -> DataFrame:
    """Pre-tests without a post-test in the ``days`` after them, per staffid and block of that many days.

    A post-test counts in the block of its date and in the one before, the only two
    with pre-tests that it can answer. So the state of a person with very many
    sittings is spread over blocks, and sittings may come in any order or repeatedly.
    ``last_post`` is the latest post-test of a group.
    """
    day = F.datediff("test_date", F.lit("1970-01-01").cast("date"))
    block = day - F.pmod(day, F.lit(days))
    never = F.lit(None).cast("timestamp_ntz")
    pre = pre_test.select(F.col("id").alias(S.KEY), F.col("test_date").alias("pre"), never.alias("post"), block.alias("block"))
    post = post_test.select(F.col("id").alias(S.KEY), never.alias("pre"), F.col("test_date").alias("post"), F.explode(F.array(block, block - days)).alias("block"))
    groups = pre.unionByName(post).filter("pre is not null or post is not null").groupBy(S.KEY, "block").agg(
        F.collect_set("pre").alias("pres"), F.collect_set("post").alias("posts"), F.max("post").alias("last_post")
    )
    in_time = lambda p: F.exists("posts", lambda q: q.between(p, F.timestamp_add("HOUR", F.lit(24 * days), p)))
    return groups.select(S.KEY, "block", "last_post", F.filter("pres", lambda p: ~in_time(p)).alias("unanswered"))


def overdue_posttests(state: DataFrame, registration: DataFrame, facility: DataFrame, days: int) -> DataFrame:
    """Registered trainees whose post-test was due before the latest post-test of all.

    ``state`` has the current rows of :func:`unanswered_pretests`.
    """
    latest = state.agg(F.max("last_post")).first()[0]
    due = F.timestamp_add("HOUR", F.lit(24 * days), F.col("pretestdate"))
    listed = state.select(S.KEY, F.explode("unanswered").alias("pretestdate")).withColumn("due", due)
    late = listed.filter(F.col("due") < F.lit(latest).cast("timestamp_ntz"))
    places = facility.select(F.col("id").alias("facility_id"), "facility_name")
    people = registration.select(F.col("id").alias(S.KEY), D.full_name().alias("fullname"), "facility_id")
    named = late.join(growing(people), S.KEY).join(places, "facility_id", "left")
    return named.select(S.KEY, "pretestdate", "due", "fullname", "facility_name")
