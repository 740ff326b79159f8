"""Extract jobs: the training record, its parts, its order and its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traintrack import schemas as S
from traintrack.functions import derive as D
from traintrack.functions import messages as M
from traintrack.operators import decode as C
from traintrack.operators import extract as X
from traintrack.operators import ordering as O
from traintrack.operators import upsert as U
from traintrack.plans.common import log, written
from traintrack.session import run_dir, ts_literal
from traintrack.sources.message_log import append_log, max_offset, read_log
from traintrack.sources.tables import Sources, sql_type_name


def training_records_extract(
    spark: SparkSession, source_dir: str, exact_case: bool = False, check_schema: bool = True
) -> DataFrame:
    """The 28-column training record of every registration, written to a folder and read back.

    With ``check_schema`` the sources' stored schemas are checked first, and a
    missing or mistyped column stops the extract before any data is read.
    """
    if check_schema:
        source_schema_check(spark, source_dir, stop_on_failure=True)
    records = X.training_records_from(Sources(spark, source_dir), exact_case)
    return written(records, f"{run_dir(spark, 'training_records_extract')}/records")


def registration_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    proj = X.registration_projection(s.registration, s.province, s.district, s.facility, s.stakeholders)
    return proj.select(*X.PROJECTION_COLUMNS)


def full_name(spark: SparkSession, source_dir: str) -> DataFrame:
    r = Sources(spark, source_dir).registration
    return r.select(F.col("id").alias(S.KEY), D.full_name().alias("fullname"))


def financial_year(
    spark: SparkSession, source_dir: str, cutoff: str = D.FY_CUTOFF, labels: tuple[str, str] = D.FY_LABELS
) -> DataFrame:
    r = Sources(spark, source_dir).registration
    return r.select(F.col("id").alias(S.KEY), "reg_date", D.financial_year("reg_date", cutoff, labels).alias("financialyear"))


def fiscal_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    r = Sources(spark, source_dir).registration
    return r.select(F.col("id").alias(S.KEY), "reg_date", D.fiscal_quarter().alias("quarters"))


def province_code(spark: SparkSession, source_dir: str) -> DataFrame:
    p = Sources(spark, source_dir).province
    return p.select("id", "province_name", D.province_code().alias("isocode"))


def _scores(spark: SparkSession, source_dir: str, table: str, exact_case: bool) -> DataFrame:
    return X.score_sittings(Sources(spark, source_dir).table(table), table, exact_case)


def pretest_score(spark: SparkSession, source_dir: str, exact_case: bool = False) -> DataFrame:
    return _scores(spark, source_dir, "pre_test", exact_case)


def posttest_score(spark: SparkSession, source_dir: str, exact_case: bool = False) -> DataFrame:
    return _scores(spark, source_dir, "post_test", exact_case)


def manager_pretest_score(spark: SparkSession, source_dir: str, exact_case: bool = False) -> DataFrame:
    return _scores(spark, source_dir, "manager_test", exact_case)


def manager_posttest_score(spark: SparkSession, source_dir: str, exact_case: bool = False) -> DataFrame:
    return _scores(spark, source_dir, "manager_post_test", exact_case)


def order_by_registration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training records in registration order with an explicit rank 1..N."""
    return O.order_by_registration(X.training_records_from(Sources(spark, source_dir)))


def limit_offset_page(spark: SparkSession, source_dir: str, limit: int = 5000, offset: int = 0) -> DataFrame:
    """One slice of the registration order, by rank."""
    return O.page_slice(X.training_records_from(Sources(spark, source_dir)), limit, offset)


def paged_extract(spark: SparkSession, source_dir: str, page_size: int = 5000) -> DataFrame:
    """Every record once with its rank and page, written to files in rank order."""
    paged = O.with_pages(order_by_registration(spark, source_dir), page_size)
    cols = S.RECORD_COLUMNS + ["page", "rank"]
    out = written(paged.select(*cols), f"{run_dir(spark, 'paged_extract')}/pages")
    return out.select(*cols)


def extract_counts(spark: SparkSession, source_dir: str, page_size: int = 5000) -> DataFrame:
    """Rows sent per page and the running total."""
    return O.page_counts(X.training_records_from(Sources(spark, source_dir)), page_size)


def custom_sql_extract(spark: SparkSession, source_dir: str, sql_text: str | None = None) -> DataFrame:
    """Runs ``sql_text`` over the nine sources when it is not blank, else the built-in extract."""
    s = Sources(spark, source_dir)
    custom = X.custom_extract(spark, {name: s.table(name) for name in S.SOURCE_TABLES}, sql_text)
    return custom if custom is not None else X.training_records_from(s)


# Types a source column may have and still pass, by the expected type.
_COMPATIBLE = {
    "bigint": {"bigint", "int"},
    "timestamp_ntz": {"timestamp_ntz", "timestamp"},
    "string": {"string"},
}


def source_schema_check(spark: SparkSession, source_dir: str, stop_on_failure: bool = False) -> DataFrame:
    """Compares each source table's stored schema with what the extract needs.

    Reads only the tables' footers. With ``stop_on_failure`` a missing column
    or a type mismatch raises, so that an extract run can be stopped before it starts.
    """
    rows = []
    for table, expected in S.SOURCE_COLUMNS.items():
        found = {
            f.name.lower(): sql_type_name(f.dataType)
            for f in spark.read.parquet(Sources(spark, source_dir).path(table)).schema.fields
        }
        wanted = {name.lower(): t for name, t in expected}
        for name, t in expected:
            got = found.get(name.lower())
            if got is None:
                status = "missing"
            elif got in _COMPATIBLE[t]:
                status = "ok"
            else:
                status = "type_mismatch"
            rows.append((table, name, t, got, status))
        for name, got in found.items():
            if name not in wanted:
                rows.append((table, name, None, got, "extra"))
    schema = "table_name string, column_name string, expected_type string, found_type string, status string"
    result = spark.createDataFrame(rows, schema)
    if stop_on_failure:
        bad = [r for r in rows if r[4] in ("missing", "type_mismatch")]
        if bad:
            raise ValueError(f"source schema check failed: {bad[:5]}")
    return result


def publish(records: DataFrame, last_offset: int) -> DataFrame:
    """Records as log messages numbered on from the log's highest offset, in registration order.

    Every message of one publish carries the same UTC publish time.
    """
    start = last_offset + 1
    ranked = O.order_by_registration(records)
    return ranked.select(
        (F.col("rank") - 1 + F.lit(start)).cast("bigint").alias("msg_offset"),
        F.lit(0).cast("int").alias("msg_partition"),
        ts_literal().alias("msg_timestamp"),
        M.encode_json(ranked, S.RECORD_COLUMNS).alias("value"),
    )


def _continued_log(s: Sources, log_dir: str | None, job: str) -> tuple[str, int]:
    """The log to append to and its highest offset; without ``log_dir``, a copy of the source's log."""
    if log_dir is None:
        log_dir = f"{run_dir(s.spark, job)}/raw_log"
        append_log(s.training_messages, log_dir)
    return log_dir, max_offset(read_log(s.spark, log_dir))


def raw_publish(spark: SparkSession, source_dir: str, log_dir: str | None = None) -> DataFrame:
    """Appends every training record as a JSON message to the raw log; returns the appended messages.

    ``log_dir`` names an existing log; without it, a copy of the source's log is continued.
    """
    s = Sources(spark, source_dir)
    log_dir, last = _continued_log(s, log_dir, "raw_publish")
    append_log(publish(X.training_records_from(s), last), log_dir)
    sent = read_log(spark, log_dir).filter(F.col("msg_offset") > last)
    log.info("raw_publish sent %d messages", sent.count())
    return sent.select("msg_offset", "msg_partition", "value")


def changed_records_publish(spark: SparkSession, source_dir: str, log_dir: str | None = None) -> DataFrame:
    """Appends only the records that are new or differ from their last message on the log; returns those messages.

    ``log_dir`` is as for :func:`raw_publish`. A second run straight after publishes nothing.
    """
    s = Sources(spark, source_dir)
    log_dir, last = _continued_log(s, log_dir, "changed_records_publish")
    new_state = U.last_in_extract_order(X.training_records_from(s))
    published = U.latest_per_key(C.curate(read_log(spark, log_dir)))
    changed = U.unpublished_changes(new_state, published)
    numbered = O.global_rank(changed, [F.col(S.KEY).asc()])
    messages = numbered.select(
        (F.col("rank") + F.lit(last)).alias("msg_offset"), F.lit(0).alias("msg_partition"), ts_literal().alias("msg_timestamp"),
        S.KEY, "change", "value",
    )
    sent = written(messages, f"{run_dir(spark, 'changed_records_publish')}/sent")
    append_log(sent, log_dir)
    log.info("changed_records_publish sent %d messages", sent.count())
    return sent.select("msg_offset", "msg_partition", S.KEY, "change", "value")


# A user's query of recent registrations with their facility, in pages.
RECENT_REGISTRATIONS = """
SELECT r.id, r.reg_date, f.facility_name
FROM registration r LEFT JOIN facility f ON r.facility_id = f.id
WHERE r.reg_date >= '2024-10-01'
ORDER BY r.reg_date, r.id
LIMIT %(limit)s OFFSET %(offset)s
"""


def custom_query_pages(
    spark: SparkSession, source_dir: str, query: str = RECENT_REGISTRATIONS, page_size: int = 5000, log_dir: str | None = None
) -> DataFrame:
    """Runs a user's query over the sources, appends its rows to the raw log and returns them with page and position.

    A query with both paging placeholders runs once without its limit, and its rows
    are numbered in the order it gives them. One that lacks either runs as it
    stands, all on page 1. A blank text means the built-in extract in registration
    order. The columns of the query must not be called page or position.
    """
    s = Sources(spark, source_dir)
    custom = X.custom_extract(spark, {name: s.table(name) for name in S.SOURCE_TABLES}, query)
    paged = custom is None or X.has_pages(query)
    rows = X.training_records_from(s).orderBy(*O.registration_order()) if custom is None else custom
    clash = {"page", "position"} & {c.lower() for c in rows.columns}
    if clash:
        raise ValueError(f"rename the query's column {sorted(clash)[0]}")
    numbered = O.numbered(rows, "position")
    page = (F.floor((F.col("position") - 1) / page_size) + 1).cast("int") if paged else F.lit(1)
    result = numbered.select(*rows.columns, page.alias("page"), "position")
    log_dir, last = _continued_log(s, log_dir, "custom_query_pages")
    messages = numbered.select(
        (F.col("position") + F.lit(last)).alias("msg_offset"), F.lit(0).alias("msg_partition"), ts_literal().alias("msg_timestamp"),
        M.encode_json(numbered, rows.columns).alias("value"),
    )
    append_log(messages, log_dir)
    total = numbered.count()
    pages = -(-total // page_size) if paged else min(total, 1)
    log.info("custom_query_pages sent %d rows on %d pages of up to %d", total, pages, page_size if paged else total)
    return result
