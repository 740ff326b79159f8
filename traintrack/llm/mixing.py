"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from traintrack.llm.texts import SPACES, read_documents, stored

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
CLASSES_PER_DOUBLING = 4
# A document four times as long is twice as likely to get one more copy: long texts are scarce.
LENGTH_POWER = 0.5
SLOTS = 256


def word_count(text: Column) -> Column:
    """Number of words: runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACES.replace("[", "[^"))), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_no, source_size, target) from ``sizes(source, size)``.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share the
    whole corpus by weight. None gets more than three times its own size; what it
    can't take goes to the others by weight. So every target is the smaller of
    three times the size and one common level times the weight; the level follows
    from running sums over the sources in the order in which they reach their bound.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = F.array(*map(F.lit, WEIGHTS))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = per_source.withColumn("source_no", number).withColumn("weight", weights[F.col("source_no") % len(WEIGHTS)])
    bound = MOST_COPIES * F.col("source_size")
    full_first = Window.orderBy(bound / F.col("weight"), "source_no")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(bound).over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.withColumn("level", left / open_weight)
    fits = F.when(F.col("level") * F.col("weight") <= bound, F.col("level"))
    all_rows = full_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return levels.withColumn("level", F.first(fits, ignorenulls=True).over(all_rows)).select(
        "source",
        "source_no",
        "source_size",
        F.coalesce(F.least(bound.cast("double"), F.col("level") * F.col("weight")), bound.cast("double")).alias("target"),
    )


def _sample_sizes(rows: DataFrame) -> DataFrame:
    """(source_no, size_class, level, draws): the odds and the number of documents that get one more copy.

    A document's chance is ``level`` times its weight, 1 at most. Where the longest
    documents would exceed 1 their classes are taken whole and the level rises for
    the others, so that the expected words equal the source's share; a class taken
    whole has no level. From the largest class to the smallest, each then draws the
    number that brings the words taken so far nearest to what is expected, so a
    class makes up for the rounding of those before it. A source has at most a
    hundred or so classes.
    """
    classes = rows.groupBy("source_no", "size_class").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("size").cast("double").alias("words"),
        F.sum(F.col("size") * F.col("weight")).alias("weighed"),
        F.max("weight").alias("most"),
        F.first("part").alias("part"),
    )
    source = Window.partitionBy("source_no")
    longest_first = source.orderBy(F.desc("size_class"))
    so_far = longest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = F.col("part") * F.sum("words").over(source)
    longer = F.sum("words").over(so_far) - F.col("words")
    rest = F.sum("weighed").over(longest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    last = F.lead("size_class").over(longest_first).isNull()
    classes = classes.withColumn("level", F.greatest(wanted - longer, F.lit(0.0)) / rest).withColumn("last", last)
    fits = F.when((F.col("level") * F.col("most") <= 1) | F.col("last"), F.col("level"))
    classes = classes.withColumn("level", F.first(fits, ignorenulls=True).over(so_far))
    expected = F.coalesce(F.col("level") * F.col("weighed"), F.col("words"))
    ordered = classes.withColumn("expected", expected).groupBy("source_no").agg(
        F.sort_array(F.collect_list(F.struct("size_class", "n", "words", "expected", "level")), asc=False).alias("classes")
    )
    drawn = F.expr(
        """aggregate(classes,
             named_struct('owed', 0D, 'out', cast(array() as array<struct<size_class: int, level: double, draws: bigint>>)),
             (state, c) -> named_struct(
               'owed', state.owed + c.expected
                 - least(c.n, greatest(0, round((state.owed + c.expected) * c.n / c.words))) * c.words / c.n,
               'out', concat(state.out, array(named_struct('size_class', c.size_class, 'level', c.level, 'draws',
                 cast(least(c.n, greatest(0, round((state.owed + c.expected) * c.n / c.words))) as bigint))))),
             state -> state.out)"""
    )
    return ordered.select("source_no", F.explode(drawn).alias("c")).select("source_no", "c.size_class", "c.level", "c.draws")


def _ranked(rows: DataFrame) -> DataFrame:
    """Adds ``place``: the rank of each row in its source and size class by Pareto order.

    The order is that of random odds divided by the odds of ``chance``. Ranks are
    counted within slots of that order and added up over the slots, so that a class
    with very many documents is spread over many tasks.
    """
    drawn = (F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 11) + 0.5) / float(2**53)
    # Certain documents come first, impossible ones last.
    rows = rows.withColumn("order", drawn / (1 - drawn) * (1 - F.col("chance")) / F.greatest("chance", F.lit(1e-12)))
    rows = rows.withColumn("slot", F.floor(SLOTS * F.col("order") / (1 + F.col("order"))))
    keys = ["source_no", "size_class"]
    counts = rows.groupBy(*keys, "slot").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(*keys).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*keys, "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*keys, "slot").orderBy("order", "doc_id", "mix_row"))
    return rows.withColumn("place", within).join(counts, [*keys, "slot"]).withColumn("place", F.col("place") + F.col("before"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often each document enters the mix: doc_id, size, source_size, target, chance, copies, taken.

    Every document of a source gets the whole part of target / source size as
    certain copies; the rest is a Pareto order sample in which longer documents
    have better odds. Its size is fixed in each class of similar document sizes, so
    a source's words come out near its target whatever its longest documents are.
    ``taken`` is copies times size, ``chance`` the odds of one more copy. The sample
    depends on ids and sizes alone, so reruns agree. Null and empty texts have size
    0 and take nothing; a null source is a source of its own; repeated rows are
    sampled one by one; other columns are ignored.
    """
    return _mixed_rows(docs.withColumn("mix_row", F.monotonically_increasing_id())).drop("mix_row")


def _mixed_rows(docs: DataFrame) -> DataFrame:
    """What ``mix_sources`` tells, with the column ``mix_row`` that tells rows apart."""
    sizes = docs.select("mix_row", F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size"))
    sizes = stored(sizes, "mixing")
    targets = source_targets(sizes).withColumnRenamed("source", "of_source")
    placed = sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = placed.withColumn("share", share).select(
        "mix_row", "doc_id", "size", "source_no", "source_size", "target",
        F.floor("share").alias("certain"),
        (F.col("share") - F.floor("share")).alias("part"),
        F.floor(CLASSES_PER_DOUBLING * F.log2(F.greatest("size", F.lit(1)))).cast("int").alias("size_class"),
    )
    some = placed.filter("size > 0").withColumn("weight", F.pow("size", F.lit(LENGTH_POWER)))
    chance = F.coalesce(F.least(F.col("level") * F.col("weight"), F.lit(1.0)), F.lit(1.0))
    drawn = _ranked(some.join(_sample_sizes(some), ["source_no", "size_class"]).withColumn("chance", chance))
    copies = F.col("certain") + (F.col("place") <= F.col("draws")).cast("long")
    columns = ["mix_row", "doc_id", "size", "source_size", "target"]
    result = drawn.select(*columns, "chance", copies.alias("copies"))
    none = placed.filter("size = 0").select(*columns, F.lit(0.0).alias("chance"), F.lit(0).cast("long").alias("copies"))
    return result.unionByName(none).withColumn("taken", F.col("copies") * F.col("size"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it.

    Rows are taken one by one, also those with a null or repeated doc_id.
    """
    rows = stored(docs.withColumn("mix_row", F.monotonically_increasing_id()), "mixing")
    copies = _mixed_rows(rows).filter("copies > 0").select("mix_row", F.col("copies").alias("mix_copies"))
    repeated = rows.join(stored(copies, "mixing").hint("merge"), "mix_row")
    return repeated.withColumn("mix_copies", F.explode(F.sequence(F.lit(1).cast("long"), "mix_copies"))).select(*docs.columns)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the ``documents`` table is mixed."""
    return mix_sources(read_documents(spark, source_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "chance"
    )
