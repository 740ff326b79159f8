"""Quality rules whose limits adapt to each language and source, from mergeable quantile sketches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traintrack.llm.texts import SPACES, read_documents, stored

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# Measures that every text has, with the least spread between quartiles that a group is credited with.
TYPICAL = {"word_length": 0.25, "marks": 0.05}
SPREADS_ALLOWED = 3
# Measures that are 0 in most texts, with what is always allowed on top of a group's high quantile.
RARE = {"symbols": 0.15, "dup_lines": 0.1, "repeats": 0.1}
HIGH_QUANTILE = 0.99
TIMES_ALLOWED = 1.5
PRIOR_DOCUMENTS = 50


def _covered(placed: Column) -> Column:
    """Words covered by windows equal to a neighbour in the list sorted by hash and place."""
    kept = F.filter(
        F.transform(
            placed,
            lambda w, i: F.when(
                (w["h"] == F.get(placed, i - 1)["h"]) | (w["h"] == F.get(placed, i + 1)["h"]), w["i"]
            ),
        ),
        lambda place: place.isNotNull(),
    )
    sums = F.aggregate(
        F.array_sort(kept),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda s, place: F.struct(
            (s["n"] + F.least(F.lit(WINDOW_WORDS), place - s["last"])).alias("n"), place.alias("last")
        ),
    )
    return sums["n"]


def text_measures(docs: DataFrame) -> DataFrame:
    """Per document: lang, source and the counts that the rules use.

    Words are runs of anything but ASCII white space. A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", "lang", "source", text.alias("text")).withColumn(
        "words", F.array_remove(F.split("text", SPACES), "")
    )
    hashed = split.select(
        "doc_id", "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"[\p{P}\p{S}]")).cast("long").alias("n_marks"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(SPACES.replace("[", "[^"))).alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    windows = F.when(
        F.size("hashes") >= WINDOW_WORDS,
        F.transform(
            F.sequence(F.lit(1), F.size("hashes") - WINDOW_WORDS + 1),
            lambda i: F.xxhash64(F.slice("hashes", i, WINDOW_WORDS)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    windowed = hashed.withColumn("windows", windows).withColumn("n_lines", F.size("lines"))
    # Only texts with a repeated window are worth sorting.
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    windowed = windowed.withColumn("placed", F.when(repeated, placed))
    return windowed.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_marks", "n_lines",
        (F.col("n_lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(F.col("placed")), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _typical_limits(sketch: str, least_spread: float) -> dict[str, Column]:
    """Lowest and highest value allowed: the quartiles, each moved outwards by three times their distance."""
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    room = SPREADS_ALLOWED * F.greatest(high - low, F.lit(least_spread))
    return {f"least_{sketch}": low - room, f"most_{sketch}": high + room}


def _rare_limits(sketch: str, always: float) -> dict[str, Column]:
    """Highest value allowed: half as much again as the 99 % quantile, and a little more."""
    return {f"most_{sketch}": TIMES_ALLOWED * F.kll_sketch_get_quantile_double(sketch, F.lit(HIGH_QUANTILE)) + always}


def _with_limits(rows: DataFrame, learned: DataFrame, measures: dict[str, float], limits: Callable) -> DataFrame:
    """Adds to ``rows`` the limits of their language and source, learned from ``learned``.

    Each source is sketched once; the sketches of a language's sources merge into
    the language's own. A source's limits lean on its language's by as much as
    PRIOR_DOCUMENTS more documents would.
    """
    per_source = learned.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in measures)
    )
    per_lang = per_source.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(m) for m in measures))
    found = {name: limit for m, least in measures.items() for name, limit in limits(m, least).items()}
    per_lang = per_lang.select(F.col("lang").alias("in_lang"), *(limit.alias(f"lang_{name}") for name, limit in found.items()))
    both = per_source.select("lang", "source", "n", *(limit.alias(name) for name, limit in found.items())).join(
        per_lang, F.col("lang").eqNullSafe(F.col("in_lang"))
    )
    weight = F.col("n") / (F.col("n") + PRIOR_DOCUMENTS)
    table = both.select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        *((weight * F.col(name) + (1 - weight) * F.col(f"lang_{name}")).alias(name) for name in found),
    )
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return rows.join(table, same, "left").drop("of_lang", "of_source")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, base_failed and kept per document.

    A document fails the base rules with fewer than 20 words or with over 30 % of
    its words in repeated eight-word windows. The others are held against limits
    that their language and source set: first their mean word length and their
    punctuation marks a word, which every text has; then, learned only from
    documents within those limits so that junk doesn't raise them, their shares of
    symbols, repeated lines and repeated words. Null texts have no words and fail;
    null languages and sources form groups of their own; repeated rows count as
    often as they occur; other columns are ignored.
    """
    measured = stored(text_measures(docs), "quality_rules")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    shared = measured.withColumns(
        {
            "base_failed": failed,
            "word_length": F.col("word_chars") / words,
            "marks": F.col("n_marks") / words,
            "symbols": F.col("n_symbols") / words,
            "dup_lines": F.col("n_dup_lines") / lines,
            "repeats": F.col("n_repeat_words") / words,
        }
    )
    typical = ~F.col("base_failed")
    for m in TYPICAL:
        typical = typical & F.col(m).between(F.col(f"least_{m}"), F.col(f"most_{m}"))
    shared = _with_limits(shared, shared.filter(~F.col("base_failed")), TYPICAL, _typical_limits)
    shared = shared.withColumn("typical", F.coalesce(typical, F.lit(False)))
    kept = F.col("typical")
    for m in RARE:
        kept = kept & (F.col(m) <= F.col(f"most_{m}"))
    shared = _with_limits(shared, shared.filter("typical"), RARE, _rare_limits)
    return shared.withColumn("kept", F.coalesce(kept, F.lit(False))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *TYPICAL, *RARE, *(f"least_{m}" for m in TYPICAL), *(f"most_{m}" for m in [*TYPICAL, *RARE]),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality verdicts on the ``documents`` table."""
    return judge_quality(read_documents(spark, source_dir))
