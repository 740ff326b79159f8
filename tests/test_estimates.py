"""Approximate statistics, samples and models against exact or held-out checks."""

import collections
import datetime as dt
import math

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.conftest import data_dir
from traintrack.functions import derive as D
from traintrack.operators import extract as X
from traintrack.plans import reports
from traintrack.sources.tables import Sources

SRC = "sf0.01"


def test_distinct_people_within_bounds(spark):
    reg = Sources(spark, data_dir(SRC)).registration
    exact = {
        r.facility_id: r.n
        for r in reg.withColumn("d", D.nrc_digits()).groupBy("facility_id").agg(F.countDistinct("d").alias("n")).collect()
    }
    for r in reports.approx_distinct_people(spark, data_dir(SRC)).collect():
        n = exact[r.facility_id]
        assert abs(r.distinct_estimate - n) <= (2 if n < 40 else 0.05 * n)


def test_gain_quartiles_within_rank_tolerance(spark):
    t = Sources(spark, data_dir(SRC)).capacity_building
    rows = t.filter("pretestdate IS NOT NULL AND posttestdate IS NOT NULL AND pretestscore IS NOT NULL AND posttestscore IS NOT NULL")
    gains = collections.defaultdict(list)
    for r in rows.collect():
        gains[r.isocode].append(r.posttestscore - r.pretestscore)
    for r in reports.approx_score_quantiles(spark, data_dir(SRC)).collect():
        g = sorted(gains[r.isocode])
        n = len(g)
        assert r.n == n
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(g) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_facilities(spark):
    reg = Sources(spark, data_dir(SRC)).registration.filter(F.col("facility_id").isNotNull())
    counts = {r.facility_id: r["count"] for r in reg.groupBy("facility_id").count().collect()}
    n = sum(counts.values())
    got = {r.facility_id: r.est_registrations for r in reports.approx_top_facilities(spark, data_dir(SRC)).collect()}
    assert {f for f, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[f] >= 0.009 * n and abs(e - counts[f]) <= 0.001 * n for f, e in got.items())


def test_stratified_sample_is_repeatable_and_balanced(spark):
    s = Sources(spark, data_dir(SRC))
    a = {r.staffid for r in reports.stratified_sample(spark, data_dir(SRC), 0.1, 7).collect()}
    b = {r.staffid for r in reports.stratified_sample(spark, data_dir(SRC), 0.1, 7).collect()}
    assert a == b
    strata = collections.Counter(r.isocode for r in X.registrations_with_code(s.registration, s.province).collect())
    picked = collections.Counter(r.isocode for r in reports.stratified_sample(spark, data_dir(SRC), 0.1, 7).collect())
    for code, n in strata.items():
        assert abs(picked[code] - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def _accuracy(rows, label, pred):
    return sum(1 for r in rows if r[label] == r[pred]) / len(rows)


def test_pass_classifier_beats_or_matches_majority_on_held_out_rows(spark):
    out = reports.pass_classifier(spark, data_dir(SRC))
    test = [r for r in out.collect() if r.split == "test"]
    majority = max(collections.Counter(r.passed for r in test).values()) / len(test)
    assert test and _accuracy(test, "passed", "predicted") >= majority - 0.02


def test_decision_classifier_on_held_out_rows(spark):
    out = reports.decision_classifier(spark, data_dir(SRC)).collect()
    test = [r for r in out if r.split == "test"]
    majority = max(collections.Counter(r.approved for r in test).values()) / len(test)
    assert test and _accuracy(test, "approved", "predicted") >= majority - 0.02
    assert all(r.approved is None for r in out if r.split == "pending")


def test_item_difficulty_orders_against_share_correct(spark):
    rows = reports.item_response_calibration(spark, data_dir("sf0.001"), rounds=8).collect()
    items = [r for r in rows if r.item is not None]
    tests = [spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet").select("id") for t in X.TEST_LABELS]
    assert {r.staffid for r in rows if r.ability is not None} == {r.id for t in tests for r in t.collect()}
    pairs = [(a, b) for a in items for b in items if a.p_correct < b.p_correct - 0.02]
    agree = sum(1 for a, b in pairs if a.difficulty > b.difficulty)
    assert pairs and agree / len(pairs) >= 0.95
    assert abs(sum(r.difficulty for r in items) / len(items)) < 1e-6


def test_facility_clusters_cover_each_facility_once(spark):
    rows = reports.facility_kmeans(spark, data_dir("sf0.001"), k=3).collect()
    assert len(rows) == len({r.facility_id for r in rows})
    assert {r.cluster for r in rows} <= {0, 1, 2}


def test_decision_classifier_predicts_after_an_observation(spark):
    # A session with an observation, as every load of the target makes one, can't be serialized.
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    scored = reports.decision_classifier(spark, data_dir("sf0.001")).collect()
    assert len(scored) == spark.read.parquet(f"{data_dir('sf0.001')}/registration.parquet").count()
    assert all(0 <= r.p_approved <= 1 for r in scored)
