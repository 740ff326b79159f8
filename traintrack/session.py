"""Session settings and the shared work folder used for checkpoints and outputs."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Settings this library is tuned for; callers on a cluster size the partition counts.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the library's defaults; extra settings override them."""
    builder = SparkSession.builder.master(master).appName("traintrack")
    for k, v in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set to storage every executor can reach. Only a
    local session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the work root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/traintrack/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def utc_now() -> _dt.datetime:
    """Current UTC wall time without zone, at microsecond precision."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def as_datetime(value: _dt.datetime | str | None) -> _dt.datetime:
    """A write time given as such, as text or not at all, which means now."""
    if value is None:
        return utc_now()
    return _dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def ts_literal(value: _dt.datetime | str | None = None) -> Column:
    """A zone-less timestamp literal; ``None`` means now."""
    if value is None:
        value = utc_now()
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")
