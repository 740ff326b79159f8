"""Load jobs: decode and check the log, merge it into the current-state target, report on both."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traintrack import schemas as S
from traintrack.functions import messages as M
from traintrack.operators import decode as C
from traintrack.operators import extract as X
from traintrack.operators import logstats as L
from traintrack.operators import ordering as O
from traintrack.operators import upsert as U
from traintrack.operators.joins import growing
from traintrack.plans.common import log, written
from traintrack.session import as_datetime, run_dir, ts_literal
from traintrack.sources.tables import Sources
from traintrack.sources.target_store import TargetStore

REJECT_COLUMNS = ["msg_offset", S.KEY, "reason"]


def _curated(spark: SparkSession, source_dir: str, keep: list[str] | None = None) -> DataFrame:
    return C.curate(Sources(spark, source_dir).training_messages, keep)


def json_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each target row as one JSON text, NULLs kept, timestamps as plain date-time text."""
    t = Sources(spark, source_dir).capacity_building
    return t.select(S.KEY, M.encode_json(t).alias("value"))


def json_decode_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.decode_lenient(Sources(spark, source_dir).training_messages)


def json_reencode(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.reencode(_curated(spark, source_dir))


def json_decode_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fails, naming the first offending offset, when any message is not a JSON object."""
    return C.decode_strict(Sources(spark, source_dir).training_messages)


def conform_record(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.conform(Sources(spark, source_dir).training_messages)


def coerce_target_types(spark: SparkSession, source_dir: str, age_integer: bool = False) -> DataFrame:
    return C.coerce(_curated(spark, source_dir), age_integer)


def validate_records(spark: SparkSession, source_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Every decoded message with valid and reason; rejected ones are written to a rejects table."""
    checked = C.validated(_curated(spark, source_dir))
    rejects_dir = rejects_dir or f"{run_dir(spark, 'validate_records')}/rejects"
    checked.filter(~F.col("valid")).select(*REJECT_COLUMNS).write.mode("append").parquet(rejects_dir)
    return checked.select("msg_offset", S.KEY, "valid", "reason")


def latest_per_key(spark: SparkSession, source_dir: str, valid_only: bool = False) -> DataFrame:
    decoded = _curated(spark, source_dir)
    if valid_only:
        return U.latest_valid_per_key(C.validated(decoded)).select("msg_offset", *S.RECORD_COLUMNS)
    return U.latest_per_key(decoded).select("msg_offset", *S.RECORD_COLUMNS)


def log_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last loadable message of every staffid, exactly as stored on the log."""
    checked = C.validated(_curated(spark, source_dir, keep=["msg_partition", "msg_timestamp", "value"]))
    latest = U.latest_valid_per_key(checked)
    return latest.select(S.KEY, "msg_offset", "msg_partition", "msg_timestamp", "value")


def message_parse_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.parse_quality(C.outcome(Sources(spark, source_dir).training_messages))


def schema_drift_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.schema_drift(Sources(spark, source_dir).training_messages)


def log_offset_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.offset_summary(Sources(spark, source_dir).training_messages)


def out_of_order_messages(spark: SparkSession, source_dir: str, block: int = 1 << 20) -> DataFrame:
    return L.late_messages(Sources(spark, source_dir).training_messages, block)


def message_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.version_history(_curated(spark, source_dir, keep=["msg_timestamp", "value"]))


def log_head(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` messages of the log by offset, as stored."""
    messages = Sources(spark, source_dir).training_messages
    return messages.orderBy("msg_offset").limit(n).select("msg_offset", "msg_timestamp", "value")


def load_counts(spark: SparkSession, source_dir: str, batch_size: int = 100) -> DataFrame:
    """Messages per load batch of ``batch_size`` in offset order, split into valid and rejected."""
    checked = C.validated(_curated(spark, source_dir)).select("msg_offset", "valid")
    ranked = O.global_rank(checked, [F.col("msg_offset").asc()])
    batches = ranked.withColumn("batch", (F.floor((F.col("rank") - 1) / batch_size) + 1).cast("int"))
    per = batches.groupBy("batch").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("valid").cast("bigint")).alias("valid"),
        F.sum((~F.col("valid")).cast("bigint")).alias("rejected"),
    )
    return per.select(
        "batch", "messages", "valid", "rejected",
        ((F.col("batch").cast("bigint") - 1) * batch_size + F.col("messages")).alias("total"),
    )


def valid_latest_records(decoded: DataFrame, age_integer: bool = False) -> DataFrame:
    """Loadable records of a decoded batch: checked, latest per key, in target types."""
    latest = U.latest_valid_per_key(C.validated(decoded))
    return latest.select("msg_offset", *M.typed_record(age_integer))


def _applied(s: Sources, checked: DataFrame, job: str, now: _dt.datetime | str | None, target_dir: str | None) -> DataFrame:
    """Commits checked messages to the target as one batch, decoded and written once, and returns the target."""
    store = TargetStore(s.spark, f"{target_dir or run_dir(s.spark, job)}/target", initial=s.path("capacity_building"))
    n, valid = store.apply(checked, as_datetime(now), note=job)
    log.info("%s: %d messages upserted, %d rejected", job, valid, n - valid)
    store.fold_if_due()
    return store.read()


def keyed_upsert(
    spark: SparkSession, source_dir: str, now: _dt.datetime | str | None = None, target_dir: str | None = None
) -> DataFrame:
    """Merges the whole decoded log into the target; it counts once it is complete."""
    s = Sources(spark, source_dir)
    checked = C.validated(C.curate(s.training_messages, keep=["msg_partition"]))
    return _applied(s, checked, "keyed_upsert", now, target_dir)


def audit_columns(spark: SparkSession, source_dir: str, now: _dt.datetime | str | None = None) -> DataFrame:
    """inserted_at and updated_at that a merge of the log's valid messages gives each key."""
    s = Sources(spark, source_dir)
    keys = C.validated(C.curate(s.training_messages)).filter("valid").select(S.KEY)
    return U.audit_columns(s.capacity_building, keys, ts_literal(now))


def bypass_curation(
    spark: SparkSession, source_dir: str, now: _dt.datetime | str | None = None, target_dir: str | None = None
) -> DataFrame:
    """Loads the raw log straight into the target; unparsable messages are rejected too."""
    s = Sources(spark, source_dir)
    return _applied(s, C.raw_rejection(s.training_messages, keep=["msg_partition"]), "bypass_curation", now, target_dir)


def direct_target_refresh(
    spark: SparkSession, source_dir: str, now: _dt.datetime | str | None = None, target_dir: str | None = None
) -> DataFrame:
    """Refreshes the target straight from the sources: the last extract row per key, checked and merged."""
    s = Sources(spark, source_dir)
    base = target_dir or run_dir(spark, "direct_target_refresh")
    last = U.last_in_extract_order(X.training_records_from(s))
    checked = C.validated(last.withColumn("msg_offset", F.lit(None).cast("bigint")), dates_are_text=False)
    checked = written(checked, f"{run_dir(spark, 'direct_target_refresh')}/checked")
    checked.filter(~F.col("valid")).select(*REJECT_COLUMNS).write.mode("append").parquet(f"{base}/rejects")
    store = TargetStore(spark, f"{base}/target", initial=s.path("capacity_building"))
    merged = U.merge_records(store.read(hidden=True), checked.filter("valid").select(*S.RECORD_COLUMNS, "msg_offset"), ts_literal(now))
    store.commit(merged, note="direct_target_refresh")
    return store.read()


def target_change_set(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    new_state = U.last_in_extract_order(X.training_records_from(s))
    return U.change_set(new_state, s.capacity_building)


def stale_target_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target rows whose registration no longer exists."""
    s = Sources(spark, source_dir)
    ids = s.registration.select(F.col("id").alias(S.KEY))
    return s.capacity_building.join(growing(ids), S.KEY, "left_anti").select(S.KEY, "reg_date", "updated_at")


def target_preview(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    t = Sources(spark, source_dir).capacity_building
    return t.select(S.KEY, "fullname", "financialyear", "quarters", "isocode").orderBy(S.KEY).limit(n)


def target_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Sources(spark, source_dir).capacity_building
    return t.agg(F.count(F.lit(1)).alias("row_count"))


def age_as_integer(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Sources(spark, source_dir).capacity_building
    age_int = M.integer_from_text(F.trim(F.col("age")), "int")
    return t.select(S.KEY, "age", age_int.alias("age_int"), (F.col("age").isNull() | age_int.isNotNull()).alias("age_ok"))


def create_target(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    age_type: str = "string",
    init: bool = True,
    start_from_source: bool = True,
) -> DataFrame:
    """Creates the empty target when absent and returns its rows; an existing target is left as it is.

    Its key, staffid, is checked whenever a new state is committed.
    """
    s = Sources(spark, source_dir)
    base = target_dir or run_dir(spark, "create_target")
    store = TargetStore(spark, f"{base}/target", initial=s.path("capacity_building") if start_from_source else None)
    store.create(age_type=age_type, init=init)
    if not store.exists():
        return spark.createDataFrame([], S.target_schema(age_type))
    stored = spark.read.parquet(store.current_path()).select(*S.TARGET_COLUMNS)
    # A file's columns may all be NULL. The store refuses a state with a missing key, so the default below is never taken.
    return stored.withColumn(S.KEY, F.coalesce(S.KEY, F.lit(0).cast("bigint")))


def target_layout(spark: SparkSession, source_dir: str, out_dir: str | None = None, files_hint: int | None = None) -> DataFrame:
    """A copy of the target partitioned by financial year, sorted by province code and date in each file.

    Rows are range partitioned on (financialyear, isocode, reg_date) rather
    than hashed on the year, so a year holding most rows is still written by
    many tasks. An empty year shares the folder of NULL years, as folder names
    can't tell them apart; the column ``empty_year`` in the files does.
    """
    t = Sources(spark, source_dir).capacity_building
    t = t.withColumn("empty_year", F.coalesce(F.col("financialyear") == "", F.lit(False)))
    out_dir = out_dir or f"{run_dir(spark, 'target_layout')}/layout"
    n = files_hint or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = t.repartitionByRange(n, "financialyear", F.col("isocode").asc_nulls_first(), F.col("reg_date").asc_nulls_first())
    laid = laid.sortWithinPartitions("financialyear", F.col("isocode").asc_nulls_first(), F.col("reg_date").asc_nulls_first())
    laid.write.mode("errorifexists").partitionBy("financialyear").parquet(out_dir)
    stored = spark.read.schema(S.target_schema().add("empty_year", "boolean")).parquet(out_dir)
    empty = stored.filter(F.col("financialyear").isNull() & F.col("empty_year")).withColumn("financialyear", F.lit(""))
    return stored.filter(~F.col("empty_year")).unionByName(empty).select(*S.TARGET_COLUMNS)
