"""A total order with an explicit rank, pages of it, and page counts.

The rank is computed without a single-partition window: the rows are range
partitioned and sorted by the order (balanced by sampling, so one busy day or
a block of NULL dates is split across tasks), the sorted partitions are
checkpointed so that their contents are fixed, then each row's rank is its
partition's starting position plus its position inside the partition. Only the
per-partition row counts, one row per partition, travel to a small window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traintrack import schemas as S

TEST_DATES = ["pretestdate", "posttestdate", "mgr_pretestdate", "mgr_posttestdate"]


ORDER_KEYS = ["reg_date", S.KEY, *TEST_DATES]


def registration_order() -> list[Column]:
    """reg_date, then staffid, then the four test dates; NULLs first, ascending.

    Rows still tied are ordered by their remaining fields, so that the rank
    of every row is repeatable; only identical rows remain interchangeable.
    """
    rest = [c for c in S.RECORD_COLUMNS if c not in ORDER_KEYS]
    return [F.col(c).asc_nulls_first() for c in ORDER_KEYS + rest]


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Adds ``rank`` 1..N in ``order``; fully tied rows take consecutive ranks."""
    return numbered(df.orderBy(*order), rank_col)


def numbered(ordered: DataFrame, rank_col: str = "rank") -> DataFrame:
    """Adds the place 1..N of each row in a DataFrame that is already in order, whatever the order is."""
    work_root_ready(ordered)
    sorted_rows = ordered.checkpoint(eager=True)
    positioned = sorted_rows.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        positioned.join(F.broadcast(starts), "_pid")
        .withColumn(rank_col, (F.col("_start") + local + 1).cast("bigint"))
        .drop("_pid", "_mid", "_start")
    )


def work_root_ready(df: DataFrame) -> None:
    """Makes sure the session has a checkpoint folder before a checkpoint is taken."""
    from traintrack.session import work_root

    work_root(df.sparkSession)


def order_by_registration(records: DataFrame) -> DataFrame:
    return global_rank(records, registration_order())


def page_slice(records: DataFrame, limit: int = 5000, offset: int = 0) -> DataFrame:
    """Rows ranked offset+1 .. offset+limit in registration order.

    Row counts per registration day tell on which days these ranks lie; only the
    records of those days are ranked.
    """
    day = F.to_date("reg_date")
    days = records.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    until = Window.orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = days.withColumn("last", F.sum("n").over(until)).withColumn("before", F.col("last") - F.col("n"))
    needed = placed.filter((F.col("last") > offset) & (F.col("before") < offset + limit))
    found = needed.agg(
        F.min("before").alias("before"), F.min("day").alias("first"), F.max("day").alias("last"),
        F.coalesce(F.bool_or(F.col("day").isNull()), F.lit(False)).alias("undated"),
    ).first()
    dated = F.lit(False) if found["first"] is None else day.between(F.lit(found["first"]), F.lit(found["last"]))
    within = dated | F.col("reg_date").isNull() if found["undated"] else dated
    ranked = order_by_registration(records.filter(within)).withColumn("rank", F.col("rank") + F.lit(found["before"] or 0))
    return ranked.filter((F.col("rank") > offset) & (F.col("rank") <= offset + limit))


def with_pages(ranked: DataFrame, page_size: int = 5000) -> DataFrame:
    """Adds page = (rank - 1) div page_size + 1."""
    return ranked.withColumn("page", (F.floor((F.col("rank") - 1) / page_size) + 1).cast("int"))


def page_counts(records: DataFrame, page_size: int = 5000) -> DataFrame:
    """Rows per page and the running total, which follow from the number of records alone."""
    counted = records.agg(F.count(F.lit(1)).alias("n")).filter("n > 0")
    last = F.floor((F.col("n") - 1) / page_size) + 1
    pages = counted.select("n", F.explode(F.sequence(F.lit(1).cast("bigint"), last)).alias("page"))
    total = F.least(F.col("page") * page_size, F.col("n"))
    return pages.select(F.col("page").cast("int").alias("page"), (total - (F.col("page") - 1) * page_size).alias("sent"), total.alias("total"))
