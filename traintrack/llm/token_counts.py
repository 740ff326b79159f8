"""Token counts of documents without encoding them: each distinct pre-token is counted once."""

from __future__ import annotations

import os
import unicodedata
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traintrack.llm.byte_pairs import read_tokenizer
from traintrack.llm.texts import per_batch, read_documents

TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
KEPT_WORDS = 500_000
# Documents whose words, and batches whose frequencies, are held at once; both take several times the room of the texts.
DOCUMENTS_AT_ONCE = 2000
FREQUENCIES_AT_ONCE = 100
# The split pattern of the tokenizer: contractions, runs of letters, single digits, runs of other signs.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class PieceCounts(dict):
    """Number of tokens by pre-token, each found with the tokenizer once."""

    def __init__(self, tokenizer: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)

    def learn(self, pieces: list[str]) -> None:
        found = self.tokenizer.encode_batch(pieces, add_special_tokens=False)
        self.update(zip(pieces, (len(f) for f in found), strict=True))

    def of(self, pieces: list[str]) -> np.ndarray:
        if len(self) > KEPT_WORDS:
            self.clear()
        self.learn([p for p in dict.fromkeys(pieces) if p not in self])
        return np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))


class Words(dict):
    """Numbers by word as it stands in texts, with what each word holds.

    ``sure`` has the words' tokens in pieces of the tokenizer's own vocabulary. All
    other pieces have numbers too; those of a word are ``held[first[word]:first[word + 1]]``.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        counts = PieceCounts(tokenizer)
        names = counts.tokenizer.get_vocab()
        counts.learn([n[:-4] for n in names if n.endswith("</w>") and PIECES.fullmatch(n[:-4])])
        self.known = dict(counts)
        special = [t.content for t in counts.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.clear()

    def clear(self) -> None:
        """Forgets all words and pieces; call it between batches."""
        super().clear()
        self.sure, self.first, self.held = array("q"), array("q", [0]), array("q")
        self.pieces: dict[str, int] = {}

    def __missing__(self, word: bytes) -> int:
        text, sure = word.decode(), 0
        if self.special and b"<" in word:
            sure = len(self.special.findall(text))
            text = self.special.sub(" ", text)
        for piece in PIECES.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()):
            tokens = self.known.get(piece)
            if tokens is None:
                self.held.append(self.pieces.setdefault(piece, len(self.pieces)))
            else:
                sure += tokens
        number = self[word] = len(self.sure)
        self.sure.append(sure)
        self.first.append(len(self.held))
        return number

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sure tokens per text; then, by piece and text, the other pieces, their texts and how often they occur."""
        found = [t.split() for t in texts]
        row = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        number = np.fromiter(map(self.__getitem__, chain.from_iterable(found)), np.int64, len(row))
        sure, first, held = (np.array(x, np.int64) for x in (self.sure, self.first, self.held))
        totals = np.bincount(row, sure[number], len(texts)).astype(np.int64)
        each = first[number + 1] - first[number]
        row, number, each = row[each > 0], number[each > 0], each[each > 0]
        at = np.arange(each.sum()) + np.repeat(first[number] - np.cumsum(each) + each, each)
        pairs, times = np.unique(held[at] * len(texts) + np.repeat(row, each), return_counts=True)
        return totals, *np.divmod(pairs, max(len(texts), 1)), times


@lru_cache(maxsize=1)
def _words_of(tokenizer: str) -> Words:
    return Words(tokenizer)


def _packed(values: list[int] | np.ndarray) -> bytes:
    return np.array(values, np.uint32).tobytes()


def _piece_frequencies(docs: DataFrame, tokenizer: str, parts: int) -> DataFrame:
    """Per batch of documents, one row that lists them and one per part with the frequencies of its pieces.

    ``part`` comes from a piece's hash, so all frequencies of a piece meet in one
    part. A piece takes its text once per batch, whatever number of documents has it.
    """

    def prepare():
        words, batches = _words_of(tokenizer), iter(range(2**31))

        def step(batch):
            if len(words) > KEPT_WORDS:
                words.clear()
            number = TaskContext.get().partitionId() << 32 | next(batches)
            texts = [(t or "").encode() for t in batch["text"].to_pylist()]
            sure, piece, row, times = words.of(texts)
            names, (own, starts, each) = list(words.pieces), np.unique(piece, return_index=True, return_counts=True)
            named = [names[p] for p in own.tolist()]
            target = np.array([xxhash.xxh64_intdigest(n) % parts for n in named], np.int64)
            out = [(number % parts, None, b"", b"", b"")]
            order = np.argsort(target, kind="stable")
            for mine in np.split(order, np.flatnonzero(np.diff(target[order])) + 1) if len(order) else []:
                at = np.concatenate([np.arange(s, s + n) for s, n in zip(starts[mine].tolist(), each[mine].tolist())])
                texts_of = " ".join([named[p] for p in mine.tolist()])
                out.append((int(target[mine[0]]), texts_of, _packed(each[mine]), _packed(row[at]), _packed(times[at])))
            columns = dict(zip(("part", "pieces", "rows_each", "rows", "times"), map(list, zip(*out)), strict=True))
            ids = np.array([i if i is not None else 0 for i in batch["doc_id"].to_pylist()], np.int64).tobytes()
            missing = _packed([i is None for i in batch["doc_id"].to_pylist()])
            header = [ids, missing, np.array([len(t) for t in texts], np.int64).tobytes(), sure.tobytes()]
            return {"batch": [number] * len(out), **columns, "listed": [header] + [None] * (len(out) - 1)}

        return step

    schema = "batch long, part long, pieces string, rows_each binary, rows binary, times binary, listed array<binary>"
    return per_batch(docs.select(F.col("doc_id").cast("long"), "text"), prepare, schema, DOCUMENTS_AT_ONCE)


def _partial_sums(frequencies: DataFrame, tokenizer: str) -> DataFrame:
    """Tokens per document from the pieces of each part, every distinct piece counted once."""

    def prepare():
        counts = PieceCounts(tokenizer)

        def step(batch):
            columns = {n: batch[n].to_pylist() for n in ("pieces", "rows_each", "rows", "times")}
            rows, sums = [], []
            for pieces, each, row, times in zip(*columns.values(), strict=True):
                row = np.frombuffer(row, np.uint32)
                tokens = counts.of(pieces.split(" ")) if pieces else np.zeros(0, np.int64)
                tokens = np.repeat(tokens, np.frombuffer(each, np.uint32)) * np.frombuffer(times, np.uint32)
                found, place = np.unique(row, return_inverse=True)
                rows.append(found.tobytes())
                sums.append(np.bincount(place, tokens, len(found)).astype(np.int64).tobytes())
            return {"batch": batch["batch"], "rows": rows, "sums": sums, "listed": batch["listed"]}

        return step

    return per_batch(frequencies, prepare, "batch long, rows binary, sums binary, listed array<binary>", FREQUENCIES_AT_ONCE)


def _document_totals(parts: pd.DataFrame) -> pd.DataFrame:
    """The documents of one batch with the sums of all parts."""
    ids, missing, lengths, sure = next(x for x in parts["listed"] if x is not None)
    total = np.frombuffer(sure, np.int64).copy()
    for rows, sums in zip(parts["rows"], parts["sums"], strict=True):
        total[np.frombuffer(rows, np.uint32)] += np.frombuffer(sums, np.int64)
    doc_ids = pd.Series(np.frombuffer(ids, np.int64)).astype("Int64").mask(np.frombuffer(missing, np.uint32) > 0)
    return pd.DataFrame({"doc_id": doc_ids, "n_bytes": np.frombuffer(lengths, np.int64), "n_tokens": total})


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each text, special tokens within it included, none added.

    ``tokenizer`` is the JSON of a tokenizer that lower-cases, drops white space
    and splits at it. Pieces that are entries of its vocabulary, a list of fixed
    size, are summed where the text is read. The frequencies of all others meet by
    piece, each distinct piece is counted once, and the products are summed per
    document; no token ids are kept. Null and empty texts have 0 tokens; repeated
    rows are counted one by one; other columns are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequencies = _piece_frequencies(docs, tokenizer, parts).repartition(parts, "part")
    sums = _partial_sums(frequencies, tokenizer)
    return sums.groupBy("batch").applyInPandas(_document_totals, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of the ``documents`` table, with those over the context limit marked."""
    counted = count_tokens(read_documents(spark, source_dir), read_tokenizer(TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
