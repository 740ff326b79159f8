"""Shared by the vector operators: embeddings as whole numbers, and as matrices within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``embeddings`` table of a source folder."""
    return spark.read.parquet(f"{source_dir}/embeddings.parquet")


def whole_vectors(embeddings: DataFrame, scale: int, shift: int = 0) -> DataFrame:
    """(vec_id, x): each component c as floor(scale * c) + shift.

    Rows whose vector is null or holds a null, infinite or not-a-number component
    are left out. Vectors shorter than the longest count as filled up with zeros.
    Other columns are ignored.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    rows = embeddings.select("vec_id", "embedding").filter(F.col("embedding").isNotNull() & finite)
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + shift)
    filled = F.concat(whole, F.array_repeat(F.lit(shift).cast("bigint"), F.lit(width) - F.size("embedding")))
    return rows.select(F.col("vec_id").cast("long"), filled.alias("x"))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
