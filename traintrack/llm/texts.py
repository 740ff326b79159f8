"""Shared by the text operators: reading documents, splitting words, hashing them, running Python per batch."""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from traintrack.session import run_dir

# One or more characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
KEPT_WORDS = 400_000
# Stretches of text that tokenizers never join: each ends before a space that follows anything but white space.
STRETCHES = re.compile(r"(?s).[^ ]*(?:(?<=\s) +[^ ]*)*")


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table of a source folder."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written once to the session's shared work folder and read back, with a known size."""
    path = run_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def per_batch(
    rows: DataFrame, prepare: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str, at_once: int | None = None
) -> DataFrame:
    """Runs ``prepare()`` once per task and its result on each Arrow batch, giving columns by name.

    Batches are cut into pieces of ``at_once`` rows if that is given, which holds less in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = prepare()
        for batch in batches:
            size = at_once or max(batch.num_rows, 1)
            for start in range(0, batch.num_rows, size):
                yield pa.RecordBatch.from_pydict(step(batch.slice(start, size)))

    return rows.mapInArrow(run, schema)


@contextmanager
def without_collector() -> Iterator[None]:
    """Pauses Python's search for reference cycles, which goes through all kept words over and over; for work that makes none."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


def words(text: str | None) -> list[bytes]:
    """The words of a text: runs of anything but ASCII white space, with A-Z in lower case."""
    return text.encode().lower().split() if text else []


class WordHashes(dict):
    """64-bit hashes of words, kept while the vocabulary is small enough to hold."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i : len(hashes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)
