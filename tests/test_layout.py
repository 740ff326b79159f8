"""The partitioned copy of the target: same rows, one folder per year, sorted files, pruned reads."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from tests.conftest import data_dir
from traintrack import schemas as S
from traintrack.plans import load
from traintrack.sources.tables import Sources


def test_layout_prunes_and_sorts(spark, tmp_path):
    src = data_dir("odd")
    out = str(tmp_path / "layout")
    copy = load.target_layout(spark, src, out_dir=out)
    target = Sources(spark, src).capacity_building
    assert sorted(copy.collect(), key=repr) == sorted(target.select(*S.TARGET_COLUMNS).collect(), key=repr)
    year = spark.read.schema(S.target_schema()).parquet(out).filter(F.col("financialyear") == "2024").select(*S.TARGET_COLUMNS)
    plan = year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(financialyear" in plan
    assert sorted(year.collect(), key=repr) == sorted(target.filter(F.col("financialyear") == "2024").select(*S.TARGET_COLUMNS).collect(), key=repr)
    folders = {p.split("financialyear=")[1].split("/")[0] for p in glob.glob(f"{out}/financialyear=*/*.parquet")}
    assert "__HIVE_DEFAULT_PARTITION__" in folders or target.filter(F.col("financialyear").isNull()).count() == 0
    for path in glob.glob(f"{out}/financialyear=*/*.parquet"):
        rows = [(r.isocode, r.reg_date) for r in spark.read.parquet(path).select("isocode", "reg_date").collect()]

        def nulls_first(row):
            code, date = row
            return (code is not None, code or "", date is not None, date or dt.datetime.min)

        assert rows == sorted(rows, key=nulls_first)


def test_layout_keeps_empty_and_missing_years_apart(spark, tmp_path):
    rows = [(1, "2024"), (2, ""), (3, None), (4, " "), (5, "")]
    target = spark.createDataFrame(rows, "staffid bigint, financialyear string")
    for field in S.target_schema():
        if field.name not in target.columns:
            target = target.withColumn(field.name, F.lit(None).cast(field.dataType))
    target.select(*S.TARGET_COLUMNS).write.parquet(str(tmp_path / "source" / "capacity_building.parquet"))
    copy = load.target_layout(spark, str(tmp_path / "source"), out_dir=str(tmp_path / "layout"))
    assert sorted((r.staffid, r.financialyear) for r in copy.collect()) == rows
    plan = copy.filter(F.col("financialyear") == "2024")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(financialyear" in plan
