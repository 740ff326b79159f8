"""Byte-pair encoding and decoding with an automaton compiled from a tokenizer's merges."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traintrack.llm.texts import STRETCHES, per_batch, read_documents, tokenizer_path

TOKENIZER = "byte_bpe_50k.json"
KEPT_PAIRS = 150_000
KEPT_WORDS = 400_000
ROWS_AT_ONCE = 500
# The split pattern of byte-level tokenizers: contractions, letters, digits, other signs, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_of_character() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; all other bytes take the
    characters from code point 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class MergeAutomaton:
    """A deterministic automaton whose arcs are tokens and whose paths are exactly the encodings.

    It starts with one state and an arc for each byte. The gadget of a merge
    (u, v) adds an arc uv wherever v could follow u, leading where v led, and takes
    v away from what may follow u. After the last gadget just one path spells any
    given word, the one that merging in order of rank finds. A state is known by
    the token that led to it, and an arc's presence follows from the gadgets that
    made its two tokens; the table of arcs is filled as words need them, since all
    50,000 squared would not fit.
    """

    def __init__(self, tokenizer: str):
        config = json.loads(tokenizer)
        byte = byte_of_character()
        vocabulary = config["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        character = {b: c for c, b in byte.items()}
        names = [character[b] for b in range(256)]
        number = {name: i for i, name in enumerate(names)}
        self.made: dict[tuple[int, int], int] = {}
        self.halves: list[tuple[int, int] | None] = [None] * 256
        self.table: dict[int, bool] = {}
        self.arc: dict[bytes, int] = {bytes([b]): b for b in range(256)}
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            u, v, new = number[left], number[right], len(names)
            possible = self._follows(u, v, new)
            self.made[u, v] = new
            self.halves.append((u, v))
            names.append(left + right)
            number[left + right] = new
            if possible:
                self.arc[bytes(byte[c] for c in left + right)] = new
        self.reach: dict[bytes, int] = {}
        for label in self.arc:
            self.reach[label[:3]] = max(self.reach.get(label[:3], 0), len(label))
        self.packed = [vocabulary[name].to_bytes(4, "little") for name in names]

    def _follows(self, x: int, y: int, before: int) -> bool:
        """Whether the automaton of the gadgets made before ``before`` has an arc y after x."""
        while True:
            if self.made.get((x, y), before) < before:
                return False
            if x < 256 and y < 256:
                return True
            if y >= x:
                before, (u, v) = y, self.halves[y]
                if x == u == v:
                    return False
                y = u
            else:
                before, x = x, self.halves[x][1]

    def follows(self, x: int, y: int) -> bool:
        known = self.table.get(x << 32 | y)
        if known is None:
            if len(self.table) >= KEPT_PAIRS:
                self.table.clear()
            known = self.table[x << 32 | y] = self._follows(x, y, len(self.halves))
        return known

    def path(self, word: bytes) -> list[int]:
        """The arcs that spell ``word``. A position that proved a dead end is never tried again."""
        if word in self.arc:
            return [self.arc[word]]
        arc_of, reach, follows = self.arc.get, self.reach.get, self.follows
        arcs: list[int] = []
        ends, dead, at, top, n = [0], set(), 0, len(word), len(word)
        while at < n:
            for end in range(min(top, at + reach(word[at : at + 3], 3)), at, -1):
                arc = arc_of(word[at:end])
                if arc is not None and end not in dead and (not arcs or follows(arcs[-1], arc)):
                    arcs.append(arc)
                    ends.append(end)
                    at, top = end, n
                    break
            else:
                dead.add(at)
                arcs.pop()
                top = ends.pop() - 1
                at = ends[-1]
        return arcs


class Pieces(dict):
    """Packed token ids by pre-token, kept while there is room."""

    def __init__(self, automaton: MergeAutomaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, piece: str) -> bytes:
        packed = b"".join(map(self.automaton.packed.__getitem__, self.automaton.path(piece.encode())))
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(piece) < 100:
            self[piece] = packed
        return packed


class Encoder(dict):
    """Packed token ids by stretch of text, so that only new stretches are split into pre-tokens."""

    def __init__(self, automaton: MergeAutomaton):
        super().__init__()
        self.special = automaton.special
        self.pieces = Pieces(automaton)
        self.split = regex.compile(PIECES).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def __missing__(self, stretch: str) -> bytes:
        packed = b"".join(map(self.pieces.__getitem__, self.split(stretch)))
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(stretch) < 100:
            self[stretch] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text as unsigned 32-bit little-endian numbers."""
        if not text:
            return b""
        parts = self.specials.split(text) if self.specials and any(s in text for s in self.special) else [text]
        return b"".join(
            self.special[p].to_bytes(4, "little") if p in self.special else b"".join(map(self.__getitem__, STRETCHES.findall(p)))
            for p in parts
        )


@lru_cache(maxsize=1)
def arc_labels(tokenizer: str) -> dict[int, bytes]:
    """The bytes that each token id stands for; decoding needs no more of the automaton."""
    config, byte = json.loads(tokenizer), byte_of_character()
    special = {t["id"]: t["content"].encode() for t in config["added_tokens"]}
    return {i: bytes(byte[c] for c in name) for name, i in config["model"]["vocab"].items() if i not in special} | special


def text_of(tokens: bytes | None, labels: dict[int, bytes]) -> str:
    """The labels of packed token ids in a row."""
    return b"".join(map(labels.__getitem__, np.frombuffer(tokens or b"", "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder_of(tokenizer: str) -> Encoder:
    """The encoder of a tokenizer, kept from task to task."""
    return Encoder(MergeAutomaton(tokenizer))


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, tokens): each text's token ids, packed as unsigned 32-bit little-endian numbers.

    ``tokenizer`` is the JSON of a byte-level tokenizer. Its special tokens are
    recognised in the text; none are added. Null and empty texts have no tokens;
    repeated rows are encoded alike; other columns are ignored.
    """

    def prepare():
        encoder = encoder_of(tokenizer)
        return lambda batch: {"doc_id": batch["doc_id"], "tokens": [encoder.encode(t) for t in batch["text"].to_pylist()]}

    return per_batch(docs.select(F.col("doc_id").cast("long"), "text"), prepare, "doc_id long, tokens binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, tokens, text): the labels of the tokens' arcs in a row, special tokens included."""

    def prepare():
        labels = arc_labels(tokenizer)
        return lambda batch: {
            "doc_id": batch["doc_id"],
            "tokens": batch["tokens"],
            "text": [text_of(t, labels) for t in batch["tokens"].to_pylist()],
        }

    return per_batch(encoded.select("doc_id", "tokens"), prepare, "doc_id long, tokens binary, text string")


def read_tokenizer(name: str = TOKENIZER, folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(tokenizer_path(name, folder), encoding="utf-8") as file:
        return file.read()


def tokenize_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, tokens, text): documents ready for training, with the text that the tokens give back.

    Does what ``encode`` and then ``decode`` do, in one pass and with half the Python workers.
    """
    tokenizer = read_tokenizer(folder=folder)

    def prepare():
        encoder, labels = encoder_of(tokenizer), arc_labels(tokenizer)

        def step(batch):
            tokens = [encoder.encode(t) for t in batch["text"].to_pylist()]
            return {
                "doc_id": batch["doc_id"],
                "n_tokens": [len(t) // 4 for t in tokens],
                "tokens": tokens,
                "text": [text_of(t, labels) for t in tokens],
            }

        return step

    schema = "doc_id long, n_tokens long, tokens binary, text string"
    return per_batch(docs.select(F.col("doc_id").cast("long"), "text"), prepare, schema, ROWS_AT_ONCE)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of the ``documents`` table, encoded and decoded again."""
    return tokenize_documents(read_documents(spark, source_dir)).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
