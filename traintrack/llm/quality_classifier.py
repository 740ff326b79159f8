"""Quality classifier: text evidence combined with what its site and section are like."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traintrack.llm.texts import read_documents, stored

MOST_LABELLED = 20_000
VOCABULARY = 20_000
LEAST_DOCUMENTS = 5
PRIOR_DOCUMENTS = 20
LEAST_PROBABILITY = 0.5


def _terms(text: Column) -> Column:
    """Distinct terms of a text: words in lower case, runs of other signs, and one for how varied they are."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(\p{L}+|[^\p{L}\s]+)"), F.lit(1))
    return F.transform(F.array(found), lambda t: F.concat(F.array_distinct(t), F.array(_variety(t))))[0]


def _variety(terms: Column) -> Column:
    """A term that names the share of distinct terms in tenths and the length in powers of ten."""
    share = F.floor(10 * F.size(F.array_distinct(terms)) / F.greatest(F.size(terms), F.lit(1)))
    return F.concat_ws(" ", F.lit("variety"), share, F.floor(F.log10(F.size(terms) + F.lit(1.0))))


def text_evidence(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, site, section, evidence): log-odds that the text alone is good.

    A logistic regression on the presence of frequent terms, fitted on at most
    MOST_LABELLED labelled documents with an L1 penalty, as few terms matter. Good means quality 1 and toxic 0.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    chosen = labels.filter("quality is not null").select("doc_id", good.cast("double").alias("label"))
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    rows = docs.select("doc_id", F.col("source").alias("site"), F.col("lang").alias("section"), "text")
    sample = stored(rows.join(stored(chosen, "quality_classifier"), "doc_id").select("label", _terms(F.col("text")).alias("terms")), "quality_classifier")
    if sample.select("label").distinct().count() < 2:
        return rows.select("doc_id", "site", "section", F.lit(0.0).alias("evidence"))
    counter = CountVectorizer(inputCol="terms", outputCol="features", binary=True, minDF=LEAST_DOCUMENTS, vocabSize=VOCABULARY)
    counted = counter.fit(sample)
    model = LogisticRegression(regParam=0.003, elasticNetParam=1.0, maxIter=60).fit(counted.transform(sample).select("features", "label"))
    scored = model.transform(counted.transform(rows.withColumn("terms", _terms(F.col("text"))).drop("text")))
    return scored.select("doc_id", "site", "section", vector_to_array("rawPrediction")[1].alias("evidence"))


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, evidence, site_rate, section_rate, probability and kept for each document.

    The rate of good documents of a site (``source``) is its mean probability,
    shrunk towards the rate of the whole corpus as if PRIOR_DOCUMENTS more of
    those had been seen; a section (``lang`` within the site) shrinks likewise
    towards its site. A document's log-odds are its text's plus how far its
    section's lie from the corpus's. Those with a probability of one half or more
    are kept. Null and empty texts are judged by their lack of terms; null sites and
    sections are groups of their own; repeated rows are judged alike. Without
    labels of both kinds all documents are kept.
    """
    scored = stored(text_evidence(docs, labels), "quality_classifier")
    alone = 1 / (1 + F.exp(-F.col("evidence")))
    sections = scored.groupBy("site", "section").agg(F.count(F.lit(1)).alias("n"), F.sum(alone).alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))
    rate = sites.agg((F.sum("site_good") + 1) / (F.sum("site_n") + 2)).first()[0] or 0.5

    def shrunk(good: str, n: str, prior: str) -> Column:
        return (F.col(good) + PRIOR_DOCUMENTS * F.col(prior)) / (F.col(n) + PRIOR_DOCUMENTS)

    sites = sites.withColumn("rate", F.lit(rate)).withColumn("site_rate", shrunk("site_good", "site_n", "rate"))
    sites = sites.withColumnRenamed("site", "of_site")
    rates = sections.join(sites, F.col("site").eqNullSafe(F.col("of_site"))).select(
        F.col("site").alias("of_site"), F.col("section").alias("of_section"), "rate", "site_rate",
        shrunk("good", "n", "site_rate").alias("section_rate"),
    )
    same = F.col("site").eqNullSafe(F.col("of_site")) & F.col("section").eqNullSafe(F.col("of_section"))
    odds = F.col("evidence") + _log_odds(F.col("section_rate")) - _log_odds(F.col("rate"))
    return scored.join(rates, same).select(
        "doc_id", "evidence", "site_rate", "section_rate", (1 / (1 + F.exp(-odds))).alias("probability")
    ).withColumn("kept", F.col("probability") >= LEAST_PROBABILITY)


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier keeps."""
    poor = classify_quality(docs, labels).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(stored(poor, "quality_classifier").hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def classified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality classification of the ``documents`` table, learnt from the ``labels`` table."""
    return classify_quality(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet"))
