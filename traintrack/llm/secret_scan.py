"""Secrets in texts: single patterns, and parts that only mean something together."""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traintrack.llm.texts import per_batch, read_documents, stored

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Weak alone: a long run of key characters of mixed kinds, and the address of a service.
KEY = re.compile(r"[A-Za-z0-9+/]{32,}")
ADDRESS = re.compile(r"[^\s\"'<>]+")
SCHEME_SIGNS = "0123456789+.-"
KINDS = ["assign", "access", "hex", "key", "endpoint"]
LEAST_VALUE = 6
SCOPE = 400


def endpoints(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of addresses: a scheme of lower-case letters and a few signs, ``://`` and what follows.

    Looking back from each ``://`` takes time in proportion to the text, however long its words are.
    """
    last, at = 0, text.find("://")
    while at >= 0:
        before = text[last:at]
        scheme = before[len(before.rstrip(ascii_lowercase + SCHEME_SIGNS)) :].lstrip(SCHEME_SIGNS)
        rest = ADDRESS.match(text, last := at + 3)
        if scheme and rest:
            last = rest.end()
            yield at - len(scheme), last
        at = text.find("://", last)


def scan_text(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every strong span, and of weak ones if an access identifier is there at all."""
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    access = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += access
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if access:
        for m in KEY.finditer(text):
            mixed = re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]) and re.search("[0-9]", m[0])
            if mixed and not ACCESS.search(m[0]):
                found.append((m.start(), 3, m.end()))
        found += [(start, 4, end) for start, end in endpoints(text)]
    return sorted(found)


def _scan(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, spans): one row per document; row_key tells repeated rows apart."""

    def prepare():
        def step(batch):
            spans = [scan_text(t) for t in batch["text"].to_pylist()]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("stop", pa.int64())]))
            named = [[dict(zip(("start", "kind", "stop"), s, strict=True)) for s in row] for row in spans]
            return {"doc_id": batch["doc_id"], "spans": pa.array(named, kind)}

        return step

    schema = "doc_id long, spans array<struct<start: long, kind: long, stop: long>>"
    scanned = per_batch(docs.select(F.col("doc_id").cast("long"), "text"), prepare, schema)
    return scanned.withColumn("row_key", F.monotonically_increasing_id())


def linked_parts(spans: DataFrame) -> DataFrame:
    """The weak spans that have their complement in scope, from ``spans(row_key, start, kind, stop)``.

    Two spans share a scope if at most SCOPE characters lie between them. A weak
    key counts next to an access identifier; an address counts next to an access
    identifier that itself has a key, assigned, hexadecimal or weak, in scope.
    Both are interval joins on cells of the text as long as a scope.
    """

    def cells(reach: int) -> Column:
        """One row for every cell that a span, longer by ``reach`` on both sides, touches."""
        return F.explode(F.sequence(F.floor((F.col("start") - reach) / SCOPE), F.floor((F.col("stop") + reach) / SCOPE)))

    def beside(rows: DataFrame, others: DataFrame) -> DataFrame:
        near = others.select(
            F.col("row_key").alias("near_key"), F.col("start").alias("near_start"), F.col("stop").alias("near_stop"),
            cells(SCOPE).alias("near_cell"),
        )
        joined = (F.col("row_key") == F.col("near_key")) & (F.col("cell") == F.col("near_cell"))
        within = (F.col("near_start") <= F.col("stop") + SCOPE) & (F.col("near_stop") >= F.col("start") - SCOPE)
        return rows.withColumn("cell", cells(0)).join(near, joined & within, "left_semi").drop("cell").distinct()

    access = spans.filter(F.col("kind") == 1)
    keys = beside(spans.filter(F.col("kind") == 3), access)
    paired = beside(access, spans.filter(F.col("kind").isin(0, 2)).unionByName(keys))
    return keys.unionByName(beside(spans.filter(F.col("kind") == 4), paired))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, strong, spans): spans of secrets in each text, in code points, end exclusive.

    ``strong`` holds assigned values, access identifiers and long hexadecimal
    runs; ``spans`` adds keys and addresses that complete an access identifier near
    them. Both are sorted by start, then kind, whose number is its place in KINDS.
    Null and empty texts have none; repeated rows give repeated results; other
    columns are ignored.
    """
    scanned = stored(_scan(docs), "secret_scan")
    spans = scanned.filter(F.exists("spans", lambda s: s["kind"] >= 3)).select("row_key", F.inline("spans"))
    linked = linked_parts(spans).groupBy("row_key").agg(F.collect_list(F.struct("start", "kind", "stop")).alias("linked"))
    strong = F.filter("spans", lambda s: s["kind"] < 3)
    return scanned.join(linked, "row_key", "left").select(
        "doc_id",
        strong.alias("strong"),
        F.when(F.col("linked").isNull(), strong).otherwise(F.array_sort(F.concat(strong, "linked"))).alias("spans"),
    )


def _joined(spans: str) -> Column:
    """kind:start:end of all spans, with commas between."""
    names = F.array(*map(F.lit, KINDS))
    text = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"].cast("int")), s["start"], s["stop"]))
    return F.array_join(text, ",")


def _count(kind: int) -> Column:
    """How many strong spans are of the kind with this number."""
    return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table: counts of each strong kind, their digest, and all spans."""
    found = find_secrets(read_documents(spark, source_dir))
    return found.select("doc_id", *map(_count, range(3)), F.sha2(_joined("strong"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
