"""Extract and target jobs on a few made-up rows whose results are worked out by hand."""

import datetime as dt

import pytest

from traintrack import schemas as S
from traintrack.plans import extract, load, reports

MAY, OCTOBER, TEST_DAY, RETAKE = (dt.datetime(2024, m, d, 9) for m, d in [(5, 6), (10, 1), (5, 7), (6, 1)])


def sitting(number: int, day: dt.datetime, items: int, answers: str) -> dict:
    """A test row in which A is the correct option of every item; a dot is a missing answer."""
    chosen = {f"answer_{i}": None if a == "." else a for i, a in enumerate(answers, 1)}
    return {"id": number, "test_date": day, **{f"question_{i}": "A" for i in range(1, items + 1)}, **chosen}


TABLES = {
    "registration": [
        {"id": 1, "reg_date": MAY, "first_name": "Ann", "last_name": "Bwalya", "role": "Nurse", "province_id": 1, "district_id": 5, "facility_id": 7, "stakeholder_id": 2},
        {"id": 2, "reg_date": OCTOBER, "first_name": "Bo", "last_name": None, "sex": " F", "province_id": 2, "district_id": 99},
        {"id": 3, "reg_date": None, "first_name": "", "last_name": "Cy", "province_id": 3},
    ],
    "province": [{"id": 1, "province_name": " lusaka "}, {"id": 2, "province_name": "North Western"}, {"id": 3, "province_name": None}],
    "district": [{"id": 5, "district_name": "Kafue"}],
    "facility": [{"id": 7, "facility_name": " Clinic "}],
    "stakeholders": [{"id": 2, "stakeholder_name": "Partner"}],
    "pre_test": [sitting(1, TEST_DAY, 10, "AAaB.BBBBB"), sitting(1, RETAKE, 10, "AAAAAAAAAA")],
    "post_test": [sitting(2, TEST_DAY, 10, "AAAAAAAABB"), sitting(50, TEST_DAY, 10, "AAAAAAAAAA")],
    "manager_test": [sitting(1, TEST_DAY, 8, "ABABABAB")],
    "manager_post_test": [sitting(3, None, 8, "AAAAAAA.")],
}
TARGET = [(4, "Di", "2024"), (1, "Ann", None), (60, None, "2025")]
MESSAGES = ['{"staffid": 1}', "not an object", '{"staffid": "2"}', "{}", '{"staffid": 3}']


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("source")

    def write(name, rows, schema):
        full = [tuple(row.get(f.name) for f in schema) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(str(folder / f"{name}.parquet"))

    for name, rows in TABLES.items():
        write(name, rows, S.source_schema(name))
    write("capacity_building", [dict(zip(("staffid", "fullname", "financialyear"), r, strict=True)) for r in TARGET], S.target_schema())
    messages = [(i, 0, MAY, value) for i, value in enumerate(MESSAGES, 10)]
    spark.createDataFrame(messages, "msg_offset bigint, msg_partition int, msg_timestamp timestamp_ntz, value string").write.parquet(
        str(folder / "training_messages.parquet")
    )
    return str(folder)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_extract_joins_lookups_and_every_sitting(spark, source):
    records = extract.training_records_extract(spark, source)
    assert records.columns == S.RECORD_COLUMNS
    assert rows(records, "staffid", "fullname", "job_role", "financialyear", "quarters", "isocode", "province_name", "district_name", "facility_name", "stakeholder_name") == [
        (1, "Ann Bwalya", "Nurse", "2024", "Q3", "LSK", " lusaka ", "Kafue", " Clinic ", "Partner"),
        (1, "Ann Bwalya", "Nurse", "2024", "Q3", "LSK", " lusaka ", "Kafue", " Clinic ", "Partner"),
        (2, None, None, "2025", "Q1", None, "North Western", None, None, None),
        (3, " Cy", None, "2025", None, None, None, None, None, None),
    ]
    scores = ["pretestdate", "pretestscore", "posttestdate", "posttestscore", "mgr_pretestdate", "mgr_pretestscore", "mgr_posttestdate", "mgr_posttestscore"]
    assert rows(records, "staffid", *scores) == sorted(
        [
            (1, TEST_DAY, 3, None, 0, TEST_DAY, 4, None, 0),
            (1, RETAKE, 10, None, 0, TEST_DAY, 4, None, 0),
            (2, None, 0, TEST_DAY, 8, None, 0, None, 0),
            (3, None, 0, None, 0, None, 0, None, 7),
        ],
        key=repr,
    )


def test_projection_keeps_stored_text(spark, source):
    projected = extract.registration_projection(spark, source)
    assert rows(projected, "staffid", "sex", "job_role", "province_name", "district_name", "facility_name") == [
        (1, None, "Nurse", " lusaka ", "Kafue", " Clinic "),
        (2, " F", None, "North Western", None, None),
        (3, None, None, None, None, None),
    ]


def test_target_reports(spark, source):
    assert [tuple(r) for r in load.target_preview(spark, source, n=2).collect()] == [(1, "Ann", None, None, None), (4, "Di", "2024", None, None)]
    assert load.target_row_count(spark, source).first()[0] == 3
    assert rows(load.stale_target_keys(spark, source), "staffid") == [(4,), (60,)]


def test_log_reports(spark, source):
    assert [r.msg_offset for r in load.log_head(spark, source, n=2).collect()] == [10, 11]
    counts = rows(load.load_counts(spark, source, batch_size=2), "batch", "messages", "valid", "rejected", "total")
    # The text that is no object is dropped before batches are formed; the empty object is rejected in one.
    assert counts == [(1, 2, 2, 0, 2), (2, 2, 1, 1, 4)]


def test_funnel_counts_registrations_and_their_tests(spark, source):
    got = rows(reports.province_training_funnel(spark, source), "isocode", "financialyear", "registrations")
    assert got == [("LSK", "2024", 1), (None, "2025", 2)]


def test_change_set_names_inserts_updates_and_absent_keys(spark, source):
    changes = {r.staffid: r for r in load.target_change_set(spark, source).collect()}
    assert {k: r.change for k, r in changes.items()} == {1: "update", 2: "insert", 3: "insert", 4: "absent", 60: "absent"}
    assert changes[1].changed_fields.split(",")[:2] == ["fullname", "reg_date"]


def test_retention_follows_a_person_however_the_id_was_typed(spark, tmp_path):
    def day(n, hour=9):
        return dt.datetime(2024, 5, n, hour)

    people = [
        {"id": 5, "reg_date": day(1), "nrc": "12/3"}, {"id": 2, "reg_date": day(4, 8), "nrc": " 1-23"}, {"id": 9, "reg_date": day(4, 8), "nrc": "123"},
        {"id": 7, "reg_date": None, "nrc": "123"}, {"id": 8, "reg_date": day(2), "nrc": "none"}, {"id": 1, "reg_date": day(9), "nrc": "77"},
    ]
    tables = {
        "registration": people,
        "post_test": [sitting(5, TEST_DAY, 10, "AAaAAAAABB"), sitting(5, RETAKE, 10, "A........."), sitting(5, RETAKE, 10, "A.........")],
        "pre_test": [sitting(2, TEST_DAY, 10, "AAAAABBBBB"), sitting(9, TEST_DAY, 10, "..........")],
    }
    for name, given in tables.items():
        schema = S.source_schema(name)
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in given], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = sorted(tuple(r) for r in reports.repeat_training_retention(spark, str(tmp_path)).collect())
    assert got == [(2, 5, 2, 8, 5, -3), (9, 2, 0, None, 0, None)]
