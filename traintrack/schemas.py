"""Schemas of the sources, the 28-field training record and the target table."""

from __future__ import annotations

from pyspark.sql import types as T

# The training record: field name and its type in the target table, in record order.
RECORD_FIELDS: list[tuple[str, str]] = [
    ("staffid", "bigint"),
    ("fullname", "string"),
    ("reg_date", "timestamp_ntz"),
    ("decision", "string"),
    ("training_type", "string"),
    ("staff_type", "string"),
    ("nrc", "string"),
    ("sex", "string"),
    ("age", "string"),
    ("job_role", "string"),
    ("education", "string"),
    ("used_smartcare", "string"),
    ("currently_using", "string"),
    ("stakeholder_name", "string"),
    ("facility_name", "string"),
    ("province_name", "string"),
    ("district_name", "string"),
    ("financialyear", "string"),
    ("quarters", "string"),
    ("isocode", "string"),
    ("pretestdate", "timestamp_ntz"),
    ("pretestscore", "int"),
    ("posttestdate", "timestamp_ntz"),
    ("posttestscore", "int"),
    ("mgr_pretestdate", "timestamp_ntz"),
    ("mgr_pretestscore", "int"),
    ("mgr_posttestdate", "timestamp_ntz"),
    ("mgr_posttestscore", "int"),
]

RECORD_COLUMNS: list[str] = [name for name, _ in RECORD_FIELDS]
KEY = "staffid"
BUSINESS_COLUMNS: list[str] = RECORD_COLUMNS[1:]
DATE_FIELDS: list[str] = [n for n, t in RECORD_FIELDS if t == "timestamp_ntz"]
SCORE_FIELDS: list[str] = [n for n, t in RECORD_FIELDS if t == "int"]
INTEGER_FIELDS: list[str] = [KEY, *SCORE_FIELDS]
TEXT_FIELDS: list[str] = [n for n, t in RECORD_FIELDS if t == "string"]
AUDIT_COLUMNS: list[str] = ["inserted_at", "updated_at"]
TARGET_COLUMNS: list[str] = RECORD_COLUMNS + AUDIT_COLUMNS

# Column widths of the target's text columns (characters).
TEXT_WIDTHS: dict[str, int] = {
    "fullname": 255,
    "decision": 64,
    "training_type": 128,
    "staff_type": 128,
    "nrc": 64,
    "sex": 16,
    "age": 64,
    "job_role": 128,
    "education": 128,
    "used_smartcare": 32,
    "currently_using": 32,
    "stakeholder_name": 255,
    "facility_name": 255,
    "province_name": 128,
    "district_name": 128,
    "financialyear": 8,
    "quarters": 4,
    "isocode": 8,
}

# Hidden column of the stored target: offset of the message that last set a row.
LAST_OFFSET = "_last_offset"


def _type(name: str) -> T.DataType:
    return {
        "bigint": T.LongType(),
        "int": T.IntegerType(),
        "string": T.StringType(),
        "timestamp_ntz": T.TimestampNTZType(),
        "boolean": T.BooleanType(),
    }[name]


def record_schema() -> T.StructType:
    """The typed 28-field record."""
    return T.StructType([T.StructField(n, _type(t)) for n, t in RECORD_FIELDS])


def decoded_schema() -> T.StructType:
    """The record as decoded from a message: integers typed, dates still text."""
    return T.StructType(
        [T.StructField(n, _type(t if t != "timestamp_ntz" else "string")) for n, t in RECORD_FIELDS]
    )


def target_schema(age_type: str = "string") -> T.StructType:
    """The 30-column current-state target; ``age_type`` is 'string' or 'int'."""
    fields = []
    for n, t in RECORD_FIELDS:
        if n == "age":
            t = "int" if age_type in ("int", "integer") else "string"
        fields.append(T.StructField(n, _type(t), nullable=(n != KEY)))
    fields += [T.StructField(c, T.TimestampNTZType()) for c in AUDIT_COLUMNS]
    return T.StructType(fields)


LOG_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType(), False),
        T.StructField("msg_partition", T.IntegerType(), False),
        T.StructField("msg_timestamp", T.TimestampNTZType(), False),
        T.StructField("value", T.StringType()),
    ]
)

# Source tables: column name and SQL type, in table order.
_REGISTRATION = [
    ("id", "bigint"),
    ("reg_date", "timestamp_ntz"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("decision", "string"),
    ("training_type", "string"),
    ("staff_type", "string"),
    ("nrc", "string"),
    ("sex", "string"),
    ("age", "string"),
    ("role", "string"),
    ("education", "string"),
    ("used_smartcare", "string"),
    ("currently_using", "string"),
    ("province_id", "bigint"),
    ("district_id", "bigint"),
    ("facility_id", "bigint"),
    ("stakeholder_id", "bigint"),
]

# Number of question/answer items of each test table.
TEST_ITEMS: dict[str, int] = {
    "pre_test": 10,
    "post_test": 10,
    "manager_test": 8,
    "manager_post_test": 8,
}


def _test_columns(n: int) -> list[tuple[str, str]]:
    cols = [("id", "bigint"), ("test_date", "timestamp_ntz")]
    cols += [(f"question_{i}", "string") for i in range(1, n + 1)]
    cols += [(f"answer_{i}", "string") for i in range(1, n + 1)]
    return cols


SOURCE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "registration": _REGISTRATION,
    "province": [("id", "bigint"), ("province_name", "string")],
    "district": [("id", "bigint"), ("district_name", "string")],
    "facility": [("id", "bigint"), ("facility_name", "string")],
    "stakeholders": [("id", "bigint"), ("stakeholder_name", "string")],
    **{name: _test_columns(n) for name, n in TEST_ITEMS.items()},
}

SOURCE_TABLES: list[str] = list(SOURCE_COLUMNS)


def source_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, _type(t)) for n, t in SOURCE_COLUMNS[table]])
