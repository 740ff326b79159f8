"""Keyed merge semantics on small batches built here, and laws over the shared log."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from traintrack import schemas as S
from traintrack.plans import load

T1, T2, T3 = "2026-01-01 00:00:01", "2026-01-02 00:00:02", "2026-01-03 00:00:03"


def batch(spark, rows, first_offset):
    recs = [
        (first_offset + i, key, name) for i, (key, name) in enumerate(rows)
    ]
    df = spark.createDataFrame(recs, "msg_offset bigint, staffid bigint, fullname string")
    for name, kind in S.RECORD_FIELDS:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(kind))
    return df.select("msg_offset", *S.RECORD_COLUMNS)


def empty_target(spark):
    return spark.createDataFrame([], S.target_schema())


def business(df):
    return sorted(tuple(r) for r in df.select(*S.RECORD_COLUMNS).collect())


def test_change_set_and_refresh_agree(spark, tmp_path):
    src = data_dir("sf0.01")
    changes = {r.staffid: r for r in load.target_change_set(spark, src).collect()}
    refreshed = load.direct_target_refresh(spark, src, now=T1, target_dir=str(tmp_path / "r"))
    again = load.direct_target_refresh(spark, src, now=T2, target_dir=str(tmp_path / "r"))
    assert business(refreshed) == business(again)
    loaded = {r.staffid for r in refreshed.collect()}
    assert loaded <= set(changes)
    assert all(changes[k].change == "insert" for k in set(changes) - loaded)
    assert all(c.change in {"insert", "update", "unchanged", "absent"} for c in changes.values())
    assert all((c.changed_fields is not None) == (c.change == "update") for c in changes.values())


def test_audit_columns(spark):
    src = data_dir("sf0.01")
    now = dt.datetime(2030, 1, 1)
    audit = load.audit_columns(spark, src, now=now)
    stored = {r.staffid: r.inserted_at for r in load.Sources(spark, src).capacity_building.collect()}
    for r in audit.collect():
        assert r.updated_at == now
        assert r.inserted_at == (stored[r.staffid] if r.staffid in stored else now)


def test_created_target_declares_its_key(spark, tmp_path):
    for start in (True, False):
        created = load.create_target(spark, data_dir("sf0.001"), target_dir=str(tmp_path / str(start)), start_from_source=start)
        assert [f.name for f in created.schema if not f.nullable] == [S.KEY]
