"""Jobs on personal data: purging deleted staff, and releasing results without telling who is who."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traintrack import schemas as S
from traintrack.operators import people as P
from traintrack.operators import purge as G
from traintrack.operators.joins import growing
from traintrack.plans.common import log, written
from traintrack.session import run_dir
from traintrack.sources.message_log import append_log, read_log
from traintrack.sources.tables import Sources


def purge(registration: DataFrame, target: DataFrame, messages: DataFrame, out_dir: str) -> DataFrame:
    """Writes the target and the raw log anew without staff that is no longer registered; returns who that was.

    Both lie under ``out_dir``, a new folder for every run, and become current together, with the record written
    after them. The log is decoded once, to find the messages that have to go; all
    others are copied as they are.
    """
    spark = target.sparkSession
    gone = written(G.messages_of_deleted(messages, registration), f"{out_dir}/gone_messages")
    stored = written(G.unregistered(target.select(S.KEY), registration), f"{out_dir}/gone_rows")
    report = written(G.deleted_staff(stored, gone), f"{out_dir}/deleted_staff")
    target.join(growing(stored), S.KEY, "left_anti").select(*target.columns).write.parquet(f"{out_dir}/target")
    append_log(messages.join(growing(gone.select(*G.POSITION)), G.POSITION, "left_anti"), f"{out_dir}/raw_log")
    paths = spark.range(1).select(F.lit(f"{out_dir}/target").alias("target"), F.lit(f"{out_dir}/raw_log").alias("raw_log"))
    paths.write.json(f"{out_dir}/complete")
    return report


def purged_tables(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame] | None:
    """The target and raw log of a purge, or None as long as they are not both complete."""
    try:
        paths = spark.read.schema("target string, raw_log string").json(f"{out_dir}/complete").first()
    except AnalysisException:
        return None
    return (spark.read.parquet(paths["target"]), read_log(spark, paths["raw_log"])) if paths else None


def purge_deleted_staff(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Removes staff whose registration was deleted from target and raw log, so that no replay brings them back."""
    s = Sources(spark, source_dir)
    return purge(s.registration, s.capacity_building, s.training_messages, out_dir or run_dir(spark, "purge_deleted_staff"))


def anonymous_release(spark: SparkSession, source_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Test results for outside analysts, written to a folder of their own; at least ``k`` people share what each row tells."""
    work = run_dir(spark, "anonymous_release")
    target = Sources(spark, source_dir).capacity_building
    released = P.anonymous_release(target, k, lambda df, name: written(df, f"{work}/{name}"))
    released = written(released, out_dir or f"{work}/released")
    rounds = {r["hidden"]: r["count"] for r in released.groupBy("hidden").count().collect()}
    for hidden, n in sorted(rounds.items()):
        log.info("anonymous_release: %d rows released with %d attributes hidden", n, hidden)
    log.info("anonymous_release: %d rows withheld", target.count() - sum(rounds.values()))
    return released
