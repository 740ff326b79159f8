"""Helpers shared by the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("traintrack")


def written(df: DataFrame, path: str, partition_by: list[str] | None = None, sort_within: list | None = None) -> DataFrame:
    """Writes ``df`` as parquet and returns it read back, which also cuts its lineage."""
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns)
