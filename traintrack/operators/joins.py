"""How tables are joined that both grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame


def growing(table: DataFrame) -> DataFrame:
    """Marks a table to be joined by a shuffle, so that it is never collected and copied to every worker.

    The planner copies a table if it seems small. It judges by the size of the files,
    in which millions of scores or ids take a few megabytes.
    """
    return table.hint("merge")
