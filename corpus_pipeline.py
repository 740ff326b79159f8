"""From raw documents to training tokens: classify, clean, deduplicate, mix and encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traintrack.llm.byte_pairs import tokenize_documents
from traintrack.llm.line_spread import drop_spread_lines
from traintrack.llm.mixing import mix_documents
from traintrack.llm.near_duplicates import drop_near_duplicates
from traintrack.llm.quality_classifier import drop_poor_documents
from traintrack.llm.texts import read_documents, stored

LIKE_PERCENT = 80


def classify(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects."""
    return drop_poor_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def clean_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Removes boilerplate lines that many sources share; n_chars follows the text."""
    length = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return drop_spread_lines(docs).withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).drop("n_removed_lines")


def deduplicate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, alike in at least four fifths of their shingles."""
    return drop_near_duplicates(docs, LIKE_PERCENT)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeats and samples documents until each source has its share of the words."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return tokenize_documents(docs)


STAGES = [
    ("quality classifier", classify),
    ("line dedup", clean_lines),
    ("near-duplicate removal", deduplicate),
    ("source mixing", mix),
    ("tokenization", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each result is stored before the next stage reads it."""
    docs = read_documents(spark, source_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), "corpus_pipeline")
    return STAGES[-1][1](spark, docs, source_dir)
