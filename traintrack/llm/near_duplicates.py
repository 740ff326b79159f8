"""Near-duplicate documents by circulant MinHash, banding and exact verification."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traintrack.llm.texts import WordHashes, per_batch, read_documents, shingles, stored, words
from traintrack.operators.components import connected_components

SHINGLE_WORDS = 5
LIKE_PERCENT = 85
MOST_COORDINATES = 320
MISSED = 1 / 25_000
GROUP_ROWS = 1000
CACHED = 32_768


def band_shape(like_percent: int) -> tuple[int, int]:
    """How many bands of how many coordinates find pairs of at least this likeness.

    Takes the longest bands that leave out no more than MISSED of the pairs right at
    the limit, with MOST_COORDINATES in all. Longer bands bring fewer unlike pairs.
    """
    like = min(like_percent, 99) / 100

    def bands(rows: int) -> int:
        return math.ceil(math.log(MISSED) / math.log1p(-(like**rows)))

    rows = 1
    while (rows + 1) * bands(rows + 1) <= MOST_COORDINATES:
        rows += 1
    return bands(rows), rows


def _first_permutation(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row of MinHash coordinates for each non-empty set.

    The first permutation scatters the elements, the second ranks them. Every
    coordinate uses the same second permutation, shifted circularly by one more
    place, and keeps the least rank.
    """
    out = np.empty((len(sets), coordinates), np.uint32)
    start = 0
    while start < len(sets):
        end, size = start, 0
        while end < len(sets) and (size < CACHED or end == start):
            size += len(sets[end])
            end += 1
        group = sets[start:end]
        at = np.cumsum([0] + [len(s) for s in group[:-1]])
        places = _first_permutation(np.concatenate(group).astype(np.uint32))
        rank, high = np.empty_like(places), np.empty_like(places)
        for k in range(coordinates):
            np.add(places, np.uint32(k), out=rank)
            np.multiply(rank, np.uint32(0x9E3779B1), out=rank)
            np.right_shift(rank, np.uint32(15), out=high)
            np.bitwise_xor(rank, high, out=rank)
            np.multiply(rank, np.uint32(0x85EBCA77), out=rank)
            out[start:end, k] = np.minimum.reduceat(rank, at)
        start = end
    return out


def _bucket_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    banded = signature.reshape(len(signature), bands, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), banded.shape[:2]).copy()
    for i in range(rows):
        keys = (keys ^ banded[:, :, i]) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def sketch_documents(docs: DataFrame, like_percent: int = LIKE_PERCENT) -> DataFrame:
    """Per document its shingle count, a digest of its shingle set, bucket keys and a short signature."""
    bands, rows = band_shape(like_percent)

    def prepare():
        hashes = WordHashes()

        def step(batch):
            sets = [shingles(hashes.of(words(t)), SHINGLE_WORDS) for t in batch["text"].to_pylist()]
            full = [s for s in sets if len(s)]
            signature = signatures(full, bands * rows)
            offsets = np.cumsum([0] + [bands * bool(len(s)) for s in sets]).astype(np.int32)
            short = iter(signature.astype(np.uint8))
            return {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "buckets": pa.ListArray.from_arrays(pa.array(offsets), pa.array(_bucket_keys(signature, bands, rows).ravel())),
                "signature": [next(short).tobytes() if len(s) else None for s in sets],
            }

        return step

    schema = "doc_id long, n_shingles long, set_key binary, buckets array<long>, signature binary"
    return per_batch(docs.select(F.col("doc_id").cast("long"), "text"), prepare, schema)


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """(rep, shingles) with the sorted 64-bit shingle hashes of each document as bytes."""

    def prepare():
        hashes = WordHashes()
        return lambda batch: {
            "rep": batch["doc_id"],
            "shingles": [shingles(hashes.of(words(t)), SHINGLE_WORDS).tobytes() for t in batch["text"].to_pylist()],
        }

    return per_batch(docs, prepare, "rep long, shingles binary")


def _links_in_group(
    ids: np.ndarray, block: np.ndarray, across: bool, short: np.ndarray, sets: list[np.ndarray], like_percent: int
) -> list:
    """Links that join the group's like documents; none that closes a circle.

    Pairs whose short signatures are five standard deviations below the limit
    are left out, as are pairs that other links already join. All others are
    decided on their full sets.
    """
    like, coordinates = like_percent / 100, short.shape[1]
    least = coordinates * like - 5 * (coordinates * like * (1 - like)) ** 0.5
    root, found = np.arange(len(ids)), []
    sizes = np.array([len(s) for s in sets])
    for i in range(len(ids) - 1):
        rest = np.arange(i + 1, len(ids))
        rest = rest[(root[rest] != root[i]) & ((block[rest] != block[i]) | (not across))]
        rest = rest[np.count_nonzero(short[rest] == short[i], axis=1) >= least]
        if not len(rest):
            continue
        other = np.concatenate([sets[k] for k in rest])
        place = np.minimum(np.searchsorted(sets[i], other), sizes[i] - 1)
        shared = np.add.reduceat((sets[i][place] == other).astype(np.int64), np.cumsum(sizes[rest]) - sizes[rest])
        for k in rest[100 * shared >= like_percent * (sizes[rest] + sizes[i] - shared)]:
            if root[k] != root[i]:
                root[root == root[k]] = root[i]
                found.append((ids[i], ids[k]))
    return found


def _verified_links(rows: pd.DataFrame, like_percent: int) -> pd.DataFrame:
    """Links among the rows of one pair of blocks."""
    found = []
    across = rows["low"].iloc[0] != rows["high"].iloc[0]
    for _, group in rows.groupby("group", sort=False):
        if len(group) > 1:
            short = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(len(group), -1)
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
            found += _links_in_group(group["rep"].to_numpy(), group["block"].to_numpy(), across, short, sets, like_percent)
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _blocks(grouped: DataFrame) -> DataFrame:
    """Deals groups out in blocks of about GROUP_ROWS rows and pairs the blocks of each group.

    Small groups share a block; a large group takes several, and each pair of
    its blocks becomes one piece of work, so no task holds more than two blocks.
    """
    sizes = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    shared = F.lit(1 + grouped.count() // GROUP_ROWS)
    blocks = F.ceil(F.col("members") / GROUP_ROWS)
    dealt = grouped.join(sizes, "group").select(
        "group",
        "rep",
        F.when(blocks > 1, F.col("group")).otherwise(-1 - F.pmod(F.xxhash64("group"), shared)).alias("bundle"),
        F.pmod(F.xxhash64("rep"), blocks).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"),
    )
    return dealt.select(
        "group", "rep", "bundle", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )


def near_duplicates(docs: DataFrame, like_percent: int = LIKE_PERCENT) -> DataFrame:
    """Groups documents whose sets of five-word shingles have a Jaccard likeness of ``like_percent`` or more.

    Returns doc_id, n_shingles, component_id (least doc_id reachable over such
    links) and kept (the document is its group's least). Words are compared with
    A-Z in lower case. A text of fewer than five words is one shingle; an empty
    or null text has none, links with nothing and is kept. A null doc_id forms no
    links. Repeated rows give repeated results; other columns are ignored.

    Equal sets are one node from the start. Sets that share a bucket form rough
    groups; inside them the links are confirmed on full sets, block by block, and
    only links that join something new leave a task.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(sketch_documents(docs, like_percent), "near_duplicates")
    full = sketches.filter(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
    reps = full.groupBy("set_key").agg(F.min("doc_id").alias("rep"))
    heads = full.join(reps.select("rep"), F.col("doc_id") == F.col("rep"), "left_semi").dropDuplicates(["doc_id"])
    entries = heads.select(F.col("doc_id").alias("rep"), F.explode("buckets").alias("bucket"))
    hubs = entries.groupBy("bucket").agg(F.min("rep").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    rough = connected_components(entries.join(hubs, "bucket").select(F.col("rep").alias("a"), F.col("hub").alias("b")))
    grouped = stored(rough.select(F.col("component").alias("group"), F.col("node").alias("rep")), "near_duplicates")
    members = grouped.select(F.col("rep").alias("doc_id"))
    sets = _shingle_sets(docs.join(members, "doc_id", "left_semi")).dropDuplicates(["rep"])
    signed = heads.select(F.col("doc_id").alias("rep"), "signature")
    work = _blocks(grouped).join(signed.join(sets, "rep"), "rep")
    links = work.groupBy("bundle", "low", "high").applyInPandas(lambda rows: _verified_links(rows, like_percent), "a long, b long")
    joined = connected_components(links).select(F.col("node").alias("rep"), "component")
    component = F.coalesce("component", "rep", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(reps.join(joined, "rep", "left"), "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, like_percent: int = LIKE_PERCENT) -> DataFrame:
    """The documents without all but one, the least doc_id, of each near-duplicate group."""
    dropped = near_duplicates(docs, like_percent).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(stored(dropped, "near_duplicates").hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read_documents(spark, source_dir), LIKE_PERCENT)
