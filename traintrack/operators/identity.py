"""Linking registrations of one person: connected components and near-duplicate names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traintrack.functions import derive as D
from traintrack.operators.components import connected_components


def rows() -> F.Column:
    """Row count aggregate."""
    return F.count(F.lit(1))


def identity_links(registration: DataFrame) -> DataFrame:
    """(id, link key) pairs: national id digits, and folded full name at a facility."""
    by_nrc = registration.select("id", F.concat(F.lit("n:"), D.nrc_digits()).alias("link"))
    name = D.fold_spaces(D.full_name())
    by_name = registration.filter(F.col("facility_id").isNotNull()).select(
        "id", F.concat(F.lit("f:"), F.col("facility_id").cast("string"), F.lit("|"), name).alias("link")
    )
    return by_nrc.unionByName(by_name).filter(F.col("link").isNotNull())


def identity_clusters(registration: DataFrame) -> DataFrame:
    """Clusters of registrations linked transitively; cluster_id is the least id.

    Each link ties its ids to the least of them, so a link shared by very many
    ids gives one edge for each. Ids without any link are clusters of one.
    """
    links = identity_links(registration)
    hubs = links.groupBy("link").agg(F.min("id").alias("hub"))
    edges = links.join(hubs, "link").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    labels = connected_components(edges).select(F.col("node").alias("id"), F.col("component").alias("label"))
    every = registration.select("id").join(labels, "id", "left").select(
        "id", F.coalesce(F.col("label"), F.col("id")).alias("label")
    )
    sizes = every.groupBy("label").agg(rows().alias("cluster_size"))
    return every.join(sizes, "label").select(
        F.col("id").alias("staffid"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def near_duplicate_names(registration: DataFrame) -> DataFrame:
    """Pairs at one facility with equal last names and first names one edit apart.

    Candidates come from one-deletion variants of the distinct names only
    (equal variant at the same position is a substitution; a variant equal to
    the other whole name is an insertion or deletion), so pairs that are not
    one edit apart are never formed, not even within a large group.
    """
    norm = registration.select(
        "id", "facility_id", F.lower(F.trim("first_name")).alias("first"), F.lower(F.trim("last_name")).alias("last")
    ).filter(
        F.col("facility_id").isNotNull() & (F.length("first") > 0) & (F.length("last") > 0)
    )
    names = norm.select("facility_id", "last", "first").distinct()
    pos = F.explode(F.sequence(F.lit(0), F.length("first"))).alias("pos")
    variants = names.select("facility_id", "last", "first", pos).select(
        "facility_id",
        "last",
        "first",
        "pos",
        F.when(F.col("pos") == 0, F.col("first"))
        .otherwise(F.concat(F.substring("first", 1, F.col("pos") - 1), F.expr("substring(first, pos + 1)")))
        .alias("variant"),
    )
    a = variants.alias("a")
    b = variants.alias("b")
    same = (F.col("a.facility_id") == F.col("b.facility_id")) & (F.col("a.last") == F.col("b.last")) & (
        F.col("a.variant") == F.col("b.variant")
    )
    shape = ((F.col("a.pos") == F.col("b.pos")) & (F.col("a.pos") > 0)) | (
        (F.col("a.pos") == 0) != (F.col("b.pos") == 0)
    )
    pairs = (
        a.join(b, same & shape)
        .filter(F.col("a.first") != F.col("b.first"))
        .select(F.col("a.facility_id").alias("facility_id"), F.col("a.last").alias("last"),
                F.col("a.first").alias("first_a"), F.col("b.first").alias("first_b"))
        .distinct()
        .filter(F.levenshtein("first_a", "first_b") == 1)
    )
    ra = norm.select(F.col("id").alias("id_a"), "facility_id", "last", F.col("first").alias("first_a"))
    rb = norm.select(F.col("id").alias("id_b"), "facility_id", "last", F.col("first").alias("first_b"))
    return (
        pairs.join(ra, ["facility_id", "last", "first_a"])
        .join(rb, ["facility_id", "last", "first_b"])
        .filter(F.col("id_a") < F.col("id_b"))
        .select("facility_id", "id_a", "id_b", "first_a", "first_b")
    )
