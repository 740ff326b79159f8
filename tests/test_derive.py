"""Derived record columns on small rows built here, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from traintrack.functions import derive as D


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def test_financial_year_and_quarter(spark):
    rows = [
        ("2019-01-01 00:00:00", "2024", "Q2"),
        ("2024-06-30 12:00:00", "2024", "Q3"),
        ("2024-09-30 23:59:59.999999", "2024", "Q4"),
        ("2024-10-01 00:00:00", "2025", "Q1"),
        ("2025-10-01 00:00:00", "2025", "Q1"),
        ("1970-01-01 00:00:00", "2024", "Q2"),
        (None, "2025", None),
    ]
    df = spark.createDataFrame([(ts(r[0]),) for r in rows], "reg_date timestamp_ntz")
    got = df.select(D.financial_year().alias("fy"), D.fiscal_quarter().alias("q")).collect()
    assert [(g.fy, g.q) for g in got] == [(r[1], r[2]) for r in rows]


def test_full_name_keeps_parts_as_stored(spark):
    rows = [("Ann", "Lee", "Ann Lee"), ("Ann", None, None), ("", "Lee", " Lee"), (" Zoë ", "NG", " Zoë  NG"), (None, None, None)]
    df = spark.createDataFrame([r[:2] for r in rows], "first_name string, last_name string")
    assert [r[0] for r in df.select(D.full_name()).collect()] == [r[2] for r in rows]


def test_province_code(spark):
    rows = [
        ("  lusaka ", "LSK"), ("North-Western", "NW"), ("North Western", None), ("", None), (None, None),
        ("Eastern\t", None), ("copperbelt", "CBP"), ("NORTHERN", "NP"), ("Muchinga", "MP"),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "province_name string")
    assert [r[0] for r in df.select(D.province_code()).collect()] == [r[1] for r in rows]


def test_score_counts_equal_pairs_ignoring_case(spark):
    def row(qs, ans):
        return tuple(qs) + tuple(ans)

    schema = ", ".join([f"question_{i} string" for i in range(1, 11)] + [f"answer_{i} string" for i in range(1, 11)])
    q = ["A"] * 10
    cases = [
        (row(q, ["A"] * 10), 10, 10),
        (row(q, ["B"] * 10), 0, 0),
        (row([None] + q[1:], [None] + ["A"] * 9), 9, 9),
        (row(q, ["a"] + ["A"] * 9), 10, 9),
        (row(q, [" A"] + ["A"] * 9), 9, 9),
    ]
    df = spark.createDataFrame([c[0] for c in cases], schema)
    got = df.select(D.test_score(10).alias("s"), D.test_score(10, exact_case=True).alias("e")).collect()
    assert [(g.s, g.e) for g in got] == [(c[1], c[2]) for c in cases]


def test_nrc_digits_and_folding(spark):
    df = spark.createDataFrame([("123456/78/1",), ("12345678 1",), (" 123456/78/1",), ("n/a",), (None,)], "nrc string")
    assert [r[0] for r in df.select(D.nrc_digits()).collect()] == ["123456781"] * 3 + [None, None]
    df = spark.createDataFrame([("  Mupe   Rural  HC ",)], "n string")
    assert df.select(D.fold_spaces(F.col("n"))).first()[0] == "mupe rural hc"


def test_exact_case_scoring_never_scores_higher(spark):
    from tests.conftest import data_dir
    from traintrack.plans import extract

    src = data_dir("odd")
    loose = extract.pretest_score(spark, src).collect()
    exact = extract.pretest_score(spark, src, exact_case=True).collect()
    assert len(loose) == len(exact)
    by_key = {}
    for r in loose:
        by_key.setdefault((r.staffid, r.pretestdate), []).append(r.pretestscore)
    for r in exact:
        assert r.pretestscore <= max(by_key[(r.staffid, r.pretestdate)])
    assert sum(r.pretestscore for r in exact) < sum(r.pretestscore for r in loose)
