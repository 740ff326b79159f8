"""Removal of boilerplate lines, found by the number of distinct sites that carry them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traintrack.llm.texts import read_documents, stored

LEAST_SITES = 10
SKETCH_BITS = 10


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, site, place, line): hashes of all lines with a word, outer white space left out."""
    lines = docs.select("doc_id", F.col("source").alias("site"), F.posexplode(F.split("text", "\n")).alias("place", "text"))
    trimmed = F.btrim("text", F.lit(" \t\n\x0b\f\r"))
    return lines.filter(F.col("text").rlike(r"\S")).select("doc_id", "site", "place", F.xxhash64(trimmed).alias("line"))


def boilerplate_lines(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """(line, first_doc) of the lines on at least ``least_sites`` distinct sites.

    One HyperLogLog sketch of sites per line decides where its estimate is more
    than four standard errors, and at least one site, off the limit. Only lines
    nearer to the limit have their distinct sites counted.
    """
    sketches = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"), F.min("doc_id").alias("first_doc")
    )
    margin = max(1.0, 4 * 1.04 / 2 ** (SKETCH_BITS / 2) * least_sites)
    spread = stored(sketches.filter(F.col("sites") >= least_sites - margin), "line_spread")
    near = F.col("sites") <= least_sites + margin
    exact = lines.join(spread.filter(near).select("line"), "line", "left_semi").groupBy("line", "site").count()
    exact = exact.groupBy("line").agg(F.count("site").alias("exact")).filter(F.col("exact") >= least_sites)
    sure = spread.filter(~near).select("line", "first_doc")
    return sure.unionByName(spread.join(exact, "line").select("line", "first_doc"))


def spread_lines(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """(doc_id, places): the lines to remove from each document, by their place from 0.

    A boilerplate line stays in the document with the least doc_id that has it. A
    document in which every line would go is a copy rather than a page with
    boilerplate, and keeps its lines.
    """
    lines = _lines(docs)
    shared = stored(boilerplate_lines(lines, least_sites), "line_spread")
    full = lines.groupBy("doc_id").agg(F.count_distinct("place").alias("n_lines"))
    found = lines.join(shared, "line").filter(F.col("doc_id") != F.col("first_doc"))
    removed = found.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    return removed.join(full, "doc_id").filter(F.size("places") < F.col("n_lines")).select("doc_id", "places")


def drop_spread_lines(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """The documents without cross-site boilerplate lines; ``n_removed_lines`` tells how many went.

    A site is a value of ``source``; a null source is no site. Lines are compared
    without outer white space, blank lines stay. Null and empty texts and rows with
    a null doc_id pass unchanged; repeated rows are treated alike.
    """
    docs = docs.drop("n_removed_lines")
    removed = stored(spread_lines(docs, least_sites), "line_spread").select(F.col("doc_id").alias("of_doc"), F.col("places").alias("gone_places"))
    joined = docs.join(removed.hint("merge"), F.col("doc_id") == F.col("of_doc"), "left")
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone_places", i))
    text = F.when(F.col("gone_places").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    count = F.when(F.col("gone_places").isNull(), 0).otherwise(F.size("gone_places"))
    return joined.withColumns({"text": text, "n_removed_lines": count.cast("long")}).drop("of_doc", "gone_places")


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table without lines that many sources share."""
    return drop_spread_lines(read_documents(spark, source_dir)).select("doc_id", "n_removed_lines", "text")
