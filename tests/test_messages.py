"""Decoding, checking and encoding messages, on messages made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from traintrack import schemas as S
from traintrack.functions import messages as M
from traintrack.operators import decode as C
from traintrack.plans import load
from traintrack.sources.tables import Sources

# Made-up log rows covering the dirty forms a log may hold.
MESSAGES = [
    (1, '{"staffid": 1, "age": 34, "x": 1}'),
    (2, '{"staffid": "2", "pretestscore": "7"}'),
    (3, '{"staffid": 3, "pretestscore": "abc"}'),
    (4, '{"staffid": 4'),
    (5, "{}"),
    (6, '{"staffid": 6, "reg_date": "not a date"}'),
    (7, '{"staffid": 7, "quarters": "Quarter1"}'),
    (8, '{"staffid": 8, "reg_date": "2024-01-02"}'),
    (9, '[{"staffid": 9}]'),
    (10, None),
    (11, ""),
    (12, '{"staffid": 12, "pretestscore": 7.5, "fullname": {"a": [1]}}'),
    (13, '{"staffid": 13, "fullname": "' + "x" * 256 + '"}'),
    (14, '{"staffid": 14, "fullname": "' + "x" * 255 + '   "}'),
]


@pytest.fixture()
def log(spark):
    rows = [(o, 0, dt.datetime(2025, 1, 1), v) for o, v in MESSAGES]
    return spark.createDataFrame(rows, S.LOG_SCHEMA)


def test_lenient_decode(log):
    got = {r.msg_offset: r for r in C.decode_lenient(log).collect()}
    assert got[1].parsed and got[1].staffid == 1 and got[1].age == "34"
    assert got[2].staffid == 2 and got[2].pretestscore == 7
    assert got[3].staffid == 3 and got[3].pretestscore is None
    assert not got[4].parsed and got[4].staffid is None
    assert got[5].parsed and all(got[5][c] is None for c in S.RECORD_COLUMNS)
    assert not got[9].parsed and not got[10].parsed and not got[11].parsed
    assert got[12].pretestscore is None and json.loads(got[12].fullname) == {"a": [1]}
    assert got[8].reg_date == "2024-01-02"


def test_validation_reasons(log):
    got = {r.msg_offset: r.reason for r in C.validated(C.curate(log)).collect()}
    assert got[5] == "null_key"
    assert got[6] == "bad_timestamp:reg_date"
    assert got[7] == "too_wide:quarters"
    assert got[8] is None
    assert got[13] == "too_wide:fullname"
    assert got[14] is None
    assert 4 not in got and 9 not in got


def test_coerce_flags_failed_fields(log):
    got = {r.msg_offset: r for r in C.coerce(C.curate(log)).collect()}
    assert got[8].reg_date == dt.datetime(2024, 1, 2)
    assert got[6].reg_date is None and got[6].bad_fields == "reg_date"
    assert got[1].bad_fields is None


def test_strict_decode_names_first_bad_offset(log):
    with pytest.raises(C.MessageNotObjectError, match="msg_offset 4"):
        C.decode_strict(log)


def test_raw_rejection(log):
    got = {r.msg_offset: r.reason for r in C.raw_rejection(log).collect()}
    assert got[4] == "unparsable" and got[9] == "unparsable" and got[10] == "unparsable"
    assert got[3] == "bad_integer:pretestscore" and got[12] == "bad_integer:pretestscore"
    assert got[2] is None


def test_reencode_round_trip(log):
    curated = C.curate(log)
    again = C.curate(C.reencode(curated).withColumn("msg_partition", F.lit(0)))
    assert sorted(curated.collect()) == sorted(again.collect())
    keys = {frozenset(json.loads(r.value)) for r in C.reencode(curated).collect()}
    assert keys == {frozenset(S.RECORD_COLUMNS)}


def test_json_encode_round_trip(spark):
    src = data_dir("sf0.01")
    target = Sources(spark, src).capacity_building
    encoded = load.json_encode(spark, src)
    schema = ", ".join(f"{n} {'string' if t.startswith('timestamp') else t}" for n, t in target.dtypes)
    decoded = encoded.select(F.from_json("value", schema).alias("r")).select("r.*")
    back = decoded.select(*[F.col(n).cast(t).alias(n) if t.startswith("timestamp") else F.col(n) for n, t in target.dtypes])
    assert sorted(back.collect()) == sorted(target.collect())
    sample = encoded.first().value
    assert "T" not in json.loads(sample)["updated_at"] and '"fullname"' in sample


def test_parse_quality_adds_up(spark):
    src = data_dir("sf0.01")
    counts = {r.outcome: r.messages for r in load.message_parse_quality(spark, src).collect()}
    assert set(counts) == {"unparsable", "null_key", "bad_timestamp", "too_wide", "valid"}
    assert sum(counts.values()) == Sources(spark, src).training_messages.count()


def test_schema_drift_matches_python(spark):
    src = data_dir("odd")
    values = [r.value for r in Sources(spark, src).training_messages.collect()]
    objs = []
    for v in values:
        try:
            d = json.loads(v)
        except (TypeError, ValueError):
            continue
        if isinstance(d, dict):
            objs.append(d)
    expected = {}
    for d in objs:
        for k in d:
            if k not in S.RECORD_COLUMNS:
                expected[(k, "unknown")] = expected.get((k, "unknown"), 0) + 1
        for k in S.RECORD_COLUMNS:
            if k not in d:
                expected[(k, "missing")] = expected.get((k, "missing"), 0) + 1
    got = {(r.member, r.kind): r.messages for r in load.schema_drift_keys(spark, src).collect()}
    assert got == expected


def test_only_one_complete_object_is_a_record(spark):
    # Made-up messages, most of them deliberately broken.
    good = ['{"staffid": 1}', "{}", ' {"staffid": "5", "other": [1, {"a": 2}]} ']
    bad = ['{"staffid": 1} trailing', '{"staffid": 1}}', '{"staffid": 1} {"staffid": 2}', '{"staffid": 1},{"staffid": 2}',
           '{"staffid": NaN}', "[1]", '[{"staffid": 1}]', '{"staffid": 1', "", "null", "5", None]
    rows = spark.createDataFrame([(v, v in good) for v in good + bad], "value string, good boolean")
    got = rows.select("value", "good", M.is_object(M.parse_json("value")).alias("parsed")).collect()
    assert [r.value for r in got if r.parsed != r.good] == []


def test_a_final_line_feed_is_no_part_of_a_date_or_number(spark):
    row = spark.createDataFrame([("2024-01-02\n", "5\n")], "d string, i string")
    assert tuple(row.select(M.parse_timestamp("d"), M.integer_from_text(F.col("i"), "int")).first()) == (None, None)


def test_numbers_keep_the_text_they_were_sent_as(spark):
    # Made-up messages; each gives its age, or None where the text is no JSON object.
    ages = {
        '{"age": 1.50}': "1.50",
        '{"age":1e5,"nrc":"2.50"}': "1e5",
        '{"age": 12345678901234567890.123}': "12345678901234567890.123",
        '{"age": 12345678901234567890123}': "12345678901234567890123",
        '{"age":-0}': "-0",
        '{"age":[1.50,"x 2.50",{"a":-1E-3}]}': '[1.50,"x 2.50",{"a":-1E-3}]',
        '{"age":"a\\"1.50,","nrc":1.50}': 'a"1.50,',
        '{"age":"' + "\\\\n" * 50_000 + '","nrc":1.50}': "\\n" * 50_000,
        '{"age":01.5}': None,
        '{"age":1.}': None,
        '{"age":1.5 2}': None,
        '{1.5:2}': None,
        '{"age":1},{"_end":"1"}': None,
    }
    log = spark.createDataFrame(list(enumerate(ages)), "msg_offset bigint, value string")
    got = {r.msg_offset: r.age for r in C.conform(log).collect()}
    assert got == {i: age for i, age in enumerate(ages.values()) if age is not None}
