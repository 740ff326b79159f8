"""Log statistics against brute-force versions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from traintrack.operators import logstats as L
from traintrack.sources.tables import Sources


def test_blocked_late_messages_match_running_max(spark):
    log = Sources(spark, data_dir("sf0.01")).training_messages
    w = Window.partitionBy("msg_partition").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    plain = log.withColumn("prior_max", F.max("msg_timestamp").over(w)).filter(F.col("msg_timestamp") < F.col("prior_max"))
    expected = sorted((r.msg_offset, r.prior_max) for r in plain.collect())
    for block in (7, 64, 1 << 20):
        got = sorted((r.msg_offset, r.prior_max) for r in L.late_messages(log, block).collect())
        assert got == expected
    assert expected


def test_version_history_matches_direct_counts(spark):
    from traintrack.operators import decode as C

    curated = C.curate(Sources(spark, data_dir("odd")).training_messages, keep=["msg_timestamp", "value"])
    got = {r.staffid: (r.versions, r.distinct_values) for r in L.version_history(curated).collect()}
    direct = curated.filter(F.col("staffid").isNotNull()).groupBy("staffid").agg(
        F.count(F.lit(1)).alias("v"), F.countDistinct("value").alias("d")
    )
    assert got == {r.staffid: (r.v, r.d) for r in direct.collect()}
