"""Whitening of embeddings: their principal components by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traintrack.llm.texts import per_batch, stored
from traintrack.llm.vectors import matrix, read_embeddings, whole_vectors

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
# Directions whose spread is this small against the largest hold nothing but rounding errors.
NO_SPREAD = 1e-10


def _added(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``part`` over all batches of vectors: tasks add up their own, Spark adds the tasks'."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix(batch["x"]))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": np.arange(total.size, dtype=np.int32), "v": total.ravel()})

    sums = rows.mapInArrow(run, f"i int, v {kind}").groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").collect()
    return np.array([r.v for r in sums])


@dataclass
class Centre:
    """The mean of n whole-number vectors, kept exactly as ``base + rest / n``."""

    n: int
    base: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame) -> Centre:
        n = vectors.count()
        sums = _added(vectors, lambda x: x.sum(axis=0), "long").astype(np.int64)
        base = sums // max(n, 1)
        return cls(n, base, sums - n * base)

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less the mean; subtracting whole numbers first loses no digits to a large mean."""
        return (x - self.base) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared length of n times each centred vector, exactly; None where 64 bits can't hold it."""
        far = np.square(self.n * self.centred(x)).sum(axis=1) > 9.2e18
        exact = np.square(self.n * (x - self.base) - self.rest).sum(axis=1)
        return [None if f else d for f, d in zip(far.tolist(), exact.tolist(), strict=True)]


def bidiagonalised(vectors: DataFrame, centre: Centre) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors, as columns, and singular values of the centred rows, largest first.

    Each step multiplies the centred rows X by a new direction and the result by X
    transposed, in one distributed pass. A left vector is as long as the table, so it
    is never gathered: u = Xw is known by its short w. Both sides are made orthogonal to
    all earlier vectors again, twice. The steps go on for as many directions as there
    are, starting afresh where a direction leads nowhere new, so equal singular values
    are all found. The small bidiagonal matrix that is left gives the result.
    """
    size = len(centre.base)
    v, w, xtu, bidiagonal = (np.zeros((size, size)) for _ in range(4))
    random = np.random.default_rng(0)
    scale, beta, ahead = 0.0, 0.0, np.zeros(size)
    for k in range(size):
        if beta <= NO_SPREAD * scale:
            beta, ahead = 0.0, random.standard_normal(size)
        for _ in range(2):
            ahead = ahead - v[:, :k] @ (v[:, :k].T @ ahead)
        v[:, k] = ahead / np.linalg.norm(ahead)
        step = v[:, k] - (beta * w[:, k - 1] if k else 0)
        xtxw = _added(vectors, lambda x, step=step: (c := centre.centred(x)).T @ (c @ step))
        for _ in range(2):
            back = w[:, :k].T @ xtxw
            step, xtxw = step - w[:, :k] @ back, xtxw - xtu[:, :k] @ back
        alpha = np.sqrt(max(step @ xtxw, 0.0))
        scale = max(scale, alpha)
        if k:
            bidiagonal[k - 1, k] = beta
        if alpha > NO_SPREAD * scale:
            bidiagonal[k, k], w[:, k], xtu[:, k] = alpha, step / alpha, xtxw / alpha
        ahead = xtu[:, k] - bidiagonal[k, k] * v[:, k]
        for _ in range(2):
            ahead = ahead - v[:, : k + 1] @ (v[:, : k + 1].T @ ahead)
        beta = np.linalg.norm(ahead)
    _, values, right = np.linalg.svd(bidiagonal)
    return v @ right.T, values


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each vector and leading component.

    The components are fitted on each distinct vector once, in whole numbers (see
    ``whole_vectors``, which also says which rows are left out). ``whitened`` is the
    centred vector's share of the component, in standard deviations. Repeated rows are
    whitened alike. There are as many components as directions with any spread: none,
    and so no rows, for an empty table or if all vectors are equal. ``deviation`` is null
    where 64 bits can't hold it.
    """
    points = stored(whole_vectors(embeddings, SCALE, SHIFT), "whitening")
    distinct = stored(points.select("x").distinct(), "whitening")
    centre = Centre.of(distinct)
    directions, values = bidiagonalised(distinct, centre) if centre.n else (np.zeros((0, 0)), np.zeros(0))
    kept = int((values[:components] > NO_SPREAD * max(values.max(initial=0), 1e-300)).sum()) if values.any() else 0
    spreads = values[:kept] / np.sqrt(max(centre.n, 1))
    explained = np.square(values[:kept]) / max(np.square(values).sum(), 1e-300)
    project = directions[:, :kept] / spreads
    error = 0.0
    if kept:
        def products(x: np.ndarray) -> np.ndarray:
            y = centre.centred(x) @ project
            return np.vstack([y.T @ y, y.sum(axis=0)])

        sums = _added(distinct, products).reshape(kept + 1, kept) / centre.n
        error = float(np.abs(sums[:kept] - np.outer(sums[kept], sums[kept]) - np.eye(kept)).max())

    def prepare():
        def step(batch: pa.RecordBatch) -> dict:
            x = matrix(batch["x"]) if kept else np.zeros((batch.num_rows, 0), np.int64)
            rows = batch.num_rows if kept else 0
            return {
                "vec_id": np.repeat(batch["vec_id"].to_numpy()[:rows], kept),
                "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), rows),
                "n": np.full(rows * kept, centre.n),
                "deviation": [d for d in (centre.deviations(x) if kept else []) for _ in range(kept)],
                "whitened": (centre.centred(x) @ project).ravel() if kept else np.zeros(0),
                "explained": np.tile(explained, rows),
                "identity_error": np.full(rows * kept, error),
            }

        return step

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return per_batch(points, prepare, schema)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``embeddings`` table along its leading principal components."""
    return whiten(read_embeddings(spark, source_dir))
