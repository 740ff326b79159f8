"""SimHash fingerprints of documents and the search for near ones through block tables."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traintrack.llm.texts import WordHashes, per_batch, words

BITS = 64
# Near copies, with four fifths of their five-word shingles in common, mostly differ in 1 to 10 bits, unrelated texts in 13 or more.
RADIUS = 10
BLOCKS = 4
BLOCK_BITS = BITS // BLOCKS


def fingerprint(hashes: np.ndarray) -> int:
    """The SimHash of a text given its words' hashes, as a signed 64-bit number.

    Terms are words and pairs of neighbouring words. Each term votes on every bit,
    for or against by its hash's bit, with weight 1 + ln(frequency).
    """
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[1:]
    pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    terms, times = np.unique(np.concatenate([hashes, pairs ^ (pairs >> np.uint64(32))]), return_counts=True)
    votes = np.unpackbits(terms.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
    weights = (1 + np.log(times)).astype(np.float32)
    return int(np.packbits(weights @ votes * 2 > weights.sum(), bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` in a new column ``name``.

    Words are compared with A-Z in lower case. Equal texts have equal fingerprints;
    null texts and texts without words have fingerprint 0.
    """

    def prepare():
        hashes = WordHashes()

        def step(batch):
            found = (hashes.of(words(t)) for t in batch[text].to_pylist())
            return {n: batch[n] for n in batch.schema.names} | {name: [fingerprint(h) for h in found]}

        return step

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != name)
    return per_batch(docs.drop(name), prepare, f"{columns}, `{name}` long")


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts from their fingerprints: 1 for equal ones, 0 if half the bits or more differ."""
    return F.greatest(F.lit(0.0), F.cos(F.lit(np.pi / BITS) * distance(a, b)))


def _block(column: str, table: int) -> Column:
    """The bits of one block of a fingerprint, with the number of its table above them."""
    bits = F.shiftrightunsigned(column, table * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    return bits.bitwiseOR(F.lit(table << BLOCK_BITS))


def _most_changed(table: int) -> int:
    """In how many bits of its block a query may differ from what it finds in a table.

    That is one bit less than the table's share of RADIUS + 1 bits. Fingerprints that
    differ by more than that in every block differ in over RADIUS bits.
    """
    return (RADIUS + 1 + table) // BLOCKS - 1


def _changes(table: int) -> np.ndarray:
    """The changes of a block under which its table is searched."""
    sizes = range(_most_changed(table) + 1)
    return np.array([sum(1 << b for b in bits) for n in sizes for bits in combinations(range(BLOCK_BITS), n)], np.int64)


def _first_table(a: str, b: str) -> Column:
    """The first table in which two fingerprints within RADIUS bits meet."""
    return F.coalesce(*(F.when(distance(_block(a, t), _block(b, t)) <= _most_changed(t), t) for t in range(BLOCKS)))


def find_near(prints: DataFrame, queries: DataFrame) -> DataFrame:
    """(query, fingerprint, n): all fingerprints of ``prints(fingerprint)`` within RADIUS bits of each distinct ``queries.query``.

    Equal fingerprints form one class of ``n`` rows, which is searched and linked once;
    its members are the rows of ``prints`` with that fingerprint. Each class stands in
    one table per block, and a query looks there for its own block and those few bits off.
    Only the first table in which two fingerprints meet links them.
    """
    known = prints.filter("fingerprint is not null").groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"))
    asked = queries.filter("query is not null").select("query").distinct()
    own = [_block("query", t) for t in range(BLOCKS)]
    tried = F.concat(*(F.transform(F.lit(_changes(t)), block.bitwiseXOR) for t, block in enumerate(own)))
    looked_up = asked.select("query", F.explode(tried).alias("asked_block"))
    tables = known.select("fingerprint", "n", F.explode(F.array(*(_block("fingerprint", t) for t in range(BLOCKS)))).alias("block"))
    near = (F.col("asked_block") == F.col("block")) & (distance(F.col("query"), F.col("fingerprint")) <= RADIUS)
    first = F.shiftright("block", BLOCK_BITS) == _first_table("query", "fingerprint")
    # Every query looks up hundreds of blocks, which the planner doesn't foresee when it picks a side to broadcast.
    return looked_up.hint("merge").join(tables, near & first).select("query", "fingerprint", "n")
