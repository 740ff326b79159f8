"""Links between the tokens of two tokenizers: where both cut a text, and how common each pair of tokens is."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traintrack.llm.byte_pairs import arc_labels, read_tokenizer
from traintrack.llm.perfect_hash import PerfectHash
from traintrack.llm.texts import STRETCHES, read_documents, stored, tokenizer_path, without_collector

TOKENIZER_A, TOKENIZER_B = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Pairs of tokens are kept in so many tables, by the first token; no table can hold more pairs than the vocabularies allow.
TABLES = 64
TASKS_AT_ONCE = 32
ROWS_AT_ONCE = 1000
KEPT_STRETCHES = 400_000
KEPT_PAIRS = 4_000_000


def _expanded(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Aligner(dict):
    """Numbers by stretch of text, and what aligning each gave. Every distinct stretch is encoded once."""

    def __init__(self, tokenizer_a: str, tokenizer_b: bytes):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(tokenizer_a), SentencePieceProcessor(model_proto=tokenizer_b)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        labels, pieces = arc_labels(tokenizer_a), self.b.id_to_piece(list(range(self.b.get_piece_size())))
        self.bytes_a = np.array([labels.get(i, b"") for i in range(max(labels) + 1)], object)
        self.bytes_b = np.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], object)
        self.length_a, self.length_b = (np.array([len(t) for t in own]) for own in (self.bytes_a, self.bytes_b))
        self.names = np.array([str(i) for i in range(max(len(labels), len(pieces)) + 1)], object)
        self.blank = self.b.piece_to_id("▁")
        self.n_b = len(pieces)
        self.clear()

    def clear(self) -> None:
        """Forgets all stretches."""
        super().clear()
        self.new: list[str] = []
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)
        self.first = np.zeros(1, np.int64)
        self.keys, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def make_room(self) -> None:
        """Starts afresh once there are too many stretches or pairs; call it between batches."""
        if len(self) > KEPT_STRETCHES or len(self.keys) > KEPT_PAIRS:
            self.clear()

    def __missing__(self, stretch: str) -> int:
        """Numbers a new stretch. It has no figures until all new ones are learned."""
        self.new.append(stretch)
        self[stretch] = number = len(self)
        return number

    def learn(self) -> None:
        """Encodes and aligns the new stretches, all at once.

        Per stretch that gives the numbers of tokens, groups and links, the groups as
        text and each linked pair with its number of links. The number of tokens is -1
        if the tokens' bytes don't give the text back.
        """
        stretches, self.new = self.new, []
        if not stretches:
            return
        ids_a = [e.ids for e in self.a.encode_batch_fast(stretches, add_special_tokens=False)]
        ids_b = [ids or [self.blank] for ids in self.b.encode([s[1:] for s in stretches], num_threads=1)]
        texts = [s.encode("utf-8", "surrogatepass") for s in stretches]
        (flat_a, n_a), (flat_b, n_b) = self._flat(ids_a), self._flat(ids_b)
        good = self._give_back(texts, flat_a, n_a, self.bytes_a, self.length_a) & self._give_back(texts, flat_b, n_b, self.bytes_b, self.length_b)
        kept = np.flatnonzero(good)
        if len(kept) < len(texts):
            flat_a, flat_b, n_a, n_b = flat_a[np.repeat(good, n_a)], flat_b[np.repeat(good, n_b)], n_a[kept], n_b[kept]
        ends_a, ends_b = np.cumsum(self.length_a[flat_a]), np.cumsum(self.length_b[flat_b])
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        stretch_ends = np.cumsum([len(texts[i]) for i in kept])
        stretch = np.searchsorted(stretch_ends, ends)
        group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        in_a, in_b = np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends))

        sizes = np.full((len(stretches), 4), [-1, 0, 0, 0])
        links = np.bincount(stretch, in_a * in_b, len(kept)).astype(np.int64)
        sizes[kept] = np.column_stack([n_a, n_b, np.bincount(stretch, minlength=len(kept)), links])
        keys, times, owner = self._pairs(flat_a, flat_b, in_a, in_b, stretch)
        each = np.bincount(kept[owner], minlength=len(stretches))

        self.groups += self._as_text(len(stretches), kept, flat_a, flat_b, group_a, group_b, stretch)
        self.sizes = np.concatenate([self.sizes, sizes])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(each)])
        self.keys, self.times = np.concatenate([self.keys, keys]), np.concatenate([self.times, times])

    @staticmethod
    def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens one after the other, and how many each stretch has."""
        return np.array(list(chain.from_iterable(ids)), np.int64), np.fromiter(map(len, ids), np.int64, len(ids))

    @staticmethod
    def _give_back(texts: list[bytes], flat: np.ndarray, n: np.ndarray, labels: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Which texts are what their tokens' bytes give. Mostly all are, which one comparison tells."""
        given, cuts = labels[flat].tolist(), np.cumsum(n)
        if b"".join(given) == b"".join(texts):
            ends = np.concatenate([[0], np.cumsum(lengths[flat])])[cuts]
            return ends == np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        return np.array([b"".join(given[end - size : end]) == t for end, size, t in zip(cuts.tolist(), n.tolist(), texts, strict=True)])

    def _pairs(self, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, stretch: np.ndarray) -> tuple:
        """Distinct linked pairs of each stretch, their numbers of links, and the stretch, in its order.

        Tokens that repeat within a group are counted before they are paired.
        """
        groups = np.arange(len(in_a))

        def distinct(ids: np.ndarray, sizes: np.ndarray) -> tuple:
            own, n = np.unique(np.repeat(groups, sizes) << 32 | ids, return_counts=True)
            return own & 0xFFFFFFFF, n, np.bincount(own >> 32, minlength=len(groups))

        (a, n_a, in_a), (b, n_b, in_b) = distinct(a, in_a), distinct(b, in_b)
        first_b = np.repeat(np.cumsum(in_b) - in_b, in_a)
        per_a = np.repeat(in_b, in_a)
        other = _expanded(first_b, per_a)
        keys, links = np.repeat(a, per_a) * self.n_b + b[other], np.repeat(n_a, per_a) * n_b[other]
        span = len(self.bytes_a) * self.n_b
        pairs, place = np.unique(np.repeat(np.repeat(stretch, in_a), per_a) * span + keys, return_inverse=True)
        owner, keys = np.divmod(pairs, span)
        return keys, np.bincount(place, links, len(pairs)).astype(np.int64), owner

    def _as_text(self, n: int, kept: np.ndarray, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, stretch: np.ndarray) -> list[str]:
        """The groups of each stretch, such as ``a1,a2|b1;a3|b2``."""
        side = np.repeat([0, 1], [len(a), len(b)])
        group = np.concatenate([group_a, group_b])
        order = np.argsort(group * 2 + side, kind="stable")
        side, group = side[order], group[order]
        next_side, next_group = np.append(side[1:], 0), np.append(group[1:], -1)
        ends = np.append(stretch, -1)
        mark = np.where(next_group != group, np.where(ends[next_group] != ends[group], 3, 2), np.where(next_side != side, 1, 0))
        words = np.empty(2 * len(order), object)
        words[::2], words[1::2] = self.names[np.concatenate([a, b])[order]], np.array([",", "|", ";", "\n"], object)[mark]
        groups = np.full(n, "", object)
        groups[kept] = "".join(words.tolist()).split("\n")[: len(kept)]
        return groups.tolist()


@lru_cache(maxsize=1)
def aligner_of(tokenizer_a: str, tokenizer_b: bytes) -> Aligner:
    """The aligner of two tokenizers, kept from task to task and from the first pass to the second."""
    return Aligner(tokenizer_a, tokenizer_b)


@dataclass
class Batch:
    """Aligned texts: per row its sizes and groups, and the pairs linked in each row with their number of links."""

    sizes: np.ndarray
    groups: list[str]
    rows: np.ndarray
    keys: np.ndarray
    times: np.ndarray

    @classmethod
    @without_collector()
    def of(cls, aligner: Aligner, texts: list[str | None], with_groups: bool) -> Batch:
        found = [STRETCHES.findall(" " + t) if t else [] for t in texts]
        row = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        number = np.fromiter(map(aligner.__getitem__, chain.from_iterable(found)), np.int64, len(row))
        aligner.learn()
        lost = np.zeros(len(texts), bool)
        lost[row[aligner.sizes[number, 0] < 0]] = True
        row, number = row[~lost[row]], number[~lost[row]]
        totals = np.column_stack([np.bincount(row, column, len(texts)) for column in aligner.sizes[number].T]).astype(np.int64)
        names, groups = aligner.groups, []
        if with_groups:
            cuts = np.cumsum(np.bincount(row, minlength=len(texts)))
            numbers = number.tolist()
            groups = [";".join(map(names.__getitem__, numbers[a:b])) for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]

        once, repeats = np.unique(row * len(names) + number, return_counts=True)
        row, number = np.divmod(once, max(len(names), 1))
        each = aligner.first[number + 1] - aligner.first[number] if len(number) else number
        at = _expanded(aligner.first[number], each)
        span = len(aligner.bytes_a) * aligner.n_b
        pairs, place = np.unique(np.repeat(row, each) * span + aligner.keys[at], return_inverse=True)
        times = np.bincount(place, aligner.times[at] * np.repeat(repeats, each), len(pairs)).astype(np.int64)
        return cls(totals, groups, *np.divmod(pairs, span), times)


def _table_of(keys: np.ndarray, n_b: int) -> np.ndarray:
    return keys // n_b % TABLES


def _packed(**columns: np.ndarray) -> bytes:
    """Columns of one length as one compressed value."""
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_pydict(columns)
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(value: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(value).read_next_batch()


def _column(value: bytes, name: str) -> np.ndarray:
    return _unpacked(value)[name].to_numpy()


def _added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their counts added."""
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _pairs_seen(docs: DataFrame, tokenizers: tuple[str, bytes]) -> DataFrame:
    """Per task and table, the distinct linked pairs and in how many of the task's documents each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, seen = aligner_of(*tokenizers), []
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                aligner.make_room()
                found = Batch.of(aligner, batch["text"].slice(start, ROWS_AT_ONCE).to_pylist(), False)
                seen.append(np.unique(found.keys, return_counts=True))
                if len(seen) > 20:
                    seen = [_added_up(seen)]
        if not seen:
            return
        keys, documents = _added_up(seen)
        table = _table_of(keys, aligner.n_b)
        part = TaskContext.get().partitionId() // TASKS_AT_ONCE
        for t in np.unique(table).tolist():
            own = table == t
            yield pa.RecordBatch.from_pydict({"table": [t], "part": [part], "seen": [_packed(key=keys[own], n=documents[own])]})

    return docs.select("text").mapInArrow(run, "table long, part long, seen binary")


def _hashed(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The minimal perfect hash of a table's pairs, and the pairs in its order to verify what is looked up."""
    keys = np.zeros(0, np.int64)
    for batch in batches:
        keys = np.unique(np.concatenate([keys, *(_column(v, "key") for v in batch["seen"].to_pylist())]))
    hashed = PerfectHash.of(keys)
    ordered = np.empty_like(keys)
    ordered[hashed.numbers(keys)] = keys
    yield pa.RecordBatch.from_pydict({"table": [key[0].as_py()], "levels": [hashed.packed()], "keys": [_packed(key=ordered)]})


def _counted(seen: pa.Table, hashed: pa.Table) -> pa.Table:
    """One dense vector of counts for a group of tasks, by hash."""
    numbers = PerfectHash.unpacked(hashed["levels"][0].as_py())
    counts = np.zeros(len(_column(hashed["keys"][0].as_py(), "key")), np.int64)
    for value in seen["seen"].to_pylist():
        found = _unpacked(value)
        counts[numbers.numbers(found["key"].to_numpy())] += found["n"].to_numpy()
    return pa.table({"table": hashed["table"], "counts": [_packed(n=counts)]})


def _summed(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of a table's count vectors."""
    total = 0
    for batch in batches:
        for value in batch["counts"].to_pylist():
            total = total + _column(value, "n")
    yield pa.RecordBatch.from_pydict({"table": [key[0].as_py()], "counts": [_packed(n=total)]})


def pair_counts(docs: DataFrame, tokenizers: tuple[str, bytes]) -> DataFrame:
    """(table, levels, keys, counts): in how many documents each pair of tokens is linked, by minimal perfect hash."""
    seen = stored(_pairs_seen(docs, tokenizers), "token_links")
    hashed = stored(seen.groupBy("table").applyInArrow(_hashed, "table long, levels array<binary>, keys binary"), "token_links")
    wanted = hashed.join(seen.select("table", F.col("part").alias("for_part")).distinct(), "table")
    vectors = seen.groupBy("table", "part").cogroup(wanted.groupBy("table", "for_part")).applyInArrow(_counted, "table long, counts binary")
    sums = vectors.groupBy("table").applyInArrow(_summed, "table long, counts binary")
    return stored(hashed.join(sums, "table"), "token_links")


def _asked(docs: DataFrame, tokenizers: tuple[str, bytes]) -> DataFrame:
    """Documents aligned again: per batch one row with their own figures, and one per table with the pairs to look up there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task, number = aligner_of(*tokenizers), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                aligner.make_room()
                piece = batch.slice(start, ROWS_AT_ONCE)
                found = Batch.of(aligner, piece["text"].to_pylist(), True)
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.groups]
                sizes = dict(zip(("n_a", "n_b", "n_groups", "n_links"), np.ascontiguousarray(found.sizes.T)))
                table = _table_of(found.keys, aligner.n_b)
                order = np.lexsort((found.keys, table))
                cuts = np.searchsorted(table[order], np.arange(TABLES + 1))
                own = [(t, order[a:b]) for t, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                links = [_packed(key=found.keys[o], row=found.rows[o].astype(np.int32), times=found.times[o]) for _, o in own]
                yield pa.RecordBatch.from_pydict({
                    "batch": [task << 32 | number] * (len(own) + 1),
                    "table": [-1, *(t for t, _ in own)],
                    "part": [task // TASKS_AT_ONCE] * (len(own) + 1),
                    "found": [_packed(doc_id=piece["doc_id"], **sizes, groups_sha256=pa.array(digests)), *links],
                })
                number += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "batch long, table long, part long, found binary")


def _looked_up(n_b: int):
    """Looks the pairs of documents up in their table and adds up what was found, per document."""

    def run(asked: pa.Table, counted: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return pa.table({"batch": pa.array([], pa.int64()), "found": pa.array([], pa.binary())})
        hashed = PerfectHash.unpacked(counted["levels"][0].as_py())
        keys, counts = _column(counted["keys"][0].as_py(), "key"), _column(counted["counts"][0].as_py(), "n")
        token, place = np.unique(keys // n_b, return_inverse=True)
        highest = np.zeros(len(token), np.int64)
        np.maximum.at(highest, place, counts)
        best = counts == highest[place]
        out = []
        for value in asked["found"].to_pylist():
            links = _unpacked(value)
            key, row, times = (links[c].to_numpy() for c in ("key", "row", "times"))
            number = hashed.numbers(key)
            if not np.array_equal(keys[number], key):
                raise LookupError("a pair of tokens is missing from its table")
            rows, place = np.unique(row, return_inverse=True)
            sums = [np.bincount(place, times * by[number], len(rows)).astype(np.int64) for by in (best, counts)]
            out.append(_packed(row=rows, n_best=sums[0], count_sum=sums[1]))
        return pa.table({"batch": asked["batch"], "found": pa.array(out, pa.binary())})

    return run


def _finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each batch with the sums from all tables."""
    documents, best, total = None, None, None
    for batch in batches:
        for value in batch["found"].to_pylist():
            part = _unpacked(value)
            if "doc_id" in part.schema.names:
                documents = part
                best, total = (np.zeros(part.num_rows, np.int64) if x is None else x[: part.num_rows] for x in (best, total))
                continue
            if best is None:
                best, total = np.zeros(ROWS_AT_ONCE, np.int64), np.zeros(ROWS_AT_ONCE, np.int64)
            rows = part["row"].to_numpy()
            best[rows] += part["n_best"].to_numpy()
            total[rows] += part["count_sum"].to_numpy()
    columns = {name: documents[name] for name in documents.schema.names}
    yield pa.RecordBatch.from_pydict({**columns, "n_best": best, "count_sum": total})


RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"


def link_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: bytes) -> DataFrame:
    """How two tokenizers' tokens line up in each text, and how common the linked pairs are.

    ``tokenizer_a`` is the JSON of a byte-level tokenizer, ``tokenizer_b`` a model
    of pieces with byte fallback that marks spaces. Both encode a space and the text, special
    tokens taken as plain text. A text is cut into groups wherever tokens of both end, and all tokens
    that share a group are linked. A pair counts once for each document that links
    it. n_best is the number of links whose pair has the highest count of all with the same first token,
    count_sum the sum of the counts over all links. Null and empty texts, and those
    that the tokens don't give back, have no tokens. Repeated rows count one by one; other
    columns are ignored.

    Counts are found in a first pass over the texts and looked up in a second one. Documents meet the counts
    in tables by first token, so no task holds all pairs.
    """
    tokenizers = (tokenizer_a, tokenizer_b)
    counted = pair_counts(docs, tokenizers)
    asked = stored(_asked(docs, tokenizers), "token_links")
    links = asked.filter("table >= 0")
    wanted = counted.join(links.select("table", F.col("part").alias("for_part")).distinct(), "table")
    n_b = aligner_of(*tokenizers).n_b
    found = links.groupBy("table", "part").cogroup(wanted.groupBy("table", "for_part")).applyInArrow(_looked_up(n_b), "batch long, found binary")
    every = asked.filter("table < 0").select("batch", "found").unionByName(found)
    return every.groupBy("batch").applyInArrow(_finished, RESULT)


def linked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in the ``documents`` table."""
    with open(tokenizer_path(TOKENIZER_B), "rb") as file:
        pieces = file.read()
    return link_tokens(read_documents(spark, source_dir), read_tokenizer(TOKENIZER_A), pieces)
