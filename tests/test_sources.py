"""Source schema check on made-up source folders with missing, mistyped and extra columns."""

import pytest

from tests.conftest import data_dir
from traintrack.plans import extract


def test_schema_check_reports_each_problem(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    good = data_dir("sf0.001")
    for name in ["province", "district", "facility", "stakeholders", "pre_test", "post_test", "manager_test", "manager_post_test"]:
        spark.read.parquet(f"{good}/{name}.parquet").write.parquet(str(src / f"{name}.parquet"))
    # A made-up registration table: no nrc, an id stored as text, an extra column, an upper-case name.
    reg = spark.read.parquet(f"{good}/registration.parquet")
    broken = reg.drop("nrc").withColumn("id", reg["id"].cast("string")).withColumn("note", reg["sex"]).withColumnRenamed("age", "AGE")
    broken.write.parquet(str(src / "registration.parquet"))
    rows = {(r.table_name, r.column_name): r for r in extract.source_schema_check(spark, str(src)).collect()}
    assert rows[("registration", "nrc")].status == "missing"
    assert rows[("registration", "id")].status == "type_mismatch" and rows[("registration", "id")].found_type == "string"
    assert rows[("registration", "note")].status == "extra"
    assert rows[("registration", "age")].status == "ok"
    assert rows[("province", "province_name")].status == "ok"
    with pytest.raises(ValueError, match="source schema check failed"):
        extract.source_schema_check(spark, str(src), stop_on_failure=True)
    assert all(r.status == "ok" for r in extract.source_schema_check(spark, good).collect())


def test_extract_stops_on_a_broken_source(spark, tmp_path):
    good = data_dir("sf0.001")
    src = tmp_path / "src"
    for name in ["province", "district", "facility", "stakeholders", "pre_test", "post_test", "manager_test", "manager_post_test"]:
        spark.read.parquet(f"{good}/{name}.parquet").write.parquet(str(src / f"{name}.parquet"))
    # A made-up registration table without its reg_date column.
    spark.read.parquet(f"{good}/registration.parquet").drop("reg_date").write.parquet(str(src / "registration.parquet"))
    with pytest.raises(ValueError, match="reg_date"):
        extract.training_records_extract(spark, str(src))
