"""Global rank, pages and page counts against a plain single-task ranking."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from traintrack import schemas as S
from traintrack.operators import extract as X
from traintrack.operators import ordering as O
from traintrack.plans import extract
from traintrack.sources.tables import Sources


def test_rank_matches_row_number(spark):
    records = X.training_records_from(Sources(spark, data_dir("odd")))
    ranked = O.order_by_registration(records.repartition(7))
    plain = records.withColumn("rank", F.row_number().over(Window.orderBy(*O.registration_order())).cast("bigint"))
    assert sorted(ranked.collect(), key=repr) == sorted(plain.collect(), key=repr)
    n = records.count()
    ranks = sorted(r.rank for r in ranked.select("rank").collect())
    assert ranks == list(range(1, n + 1))


def test_pages_cover_every_row_once(spark):
    src = data_dir("sf0.01")
    paged = extract.paged_extract(spark, src, page_size=1000)
    n = paged.count()
    assert paged.select("rank").distinct().count() == n
    counts = {r.page: r.sent for r in paged.groupBy("page").count().withColumnRenamed("count", "sent").collect()}
    assert all(v == 1000 for p, v in counts.items() if p != max(counts))
    report = extract.extract_counts(spark, src, page_size=1000).orderBy("page").collect()
    assert report[-1].total == n and [r.page for r in report] == list(range(1, len(report) + 1))


def test_slices_tile_the_order(spark):
    records = spark.createDataFrame(
        [(i, None if i % 7 == 0 else f"2024-01-{1 + i % 5:02d} 10:00:00") for i in range(60)], "staffid bigint, reg_date string"
    ).withColumn("reg_date", F.col("reg_date").cast("timestamp_ntz"))
    for field in S.target_schema():
        if field.name not in records.columns:
            records = records.withColumn(field.name, F.lit(None).cast(field.dataType))
    ranked = {r["rank"]: r.staffid for r in O.order_by_registration(records).collect()}
    assert len(ranked) == 60
    for offset in (0, 5, 25, 50, 60):
        got = {r["rank"]: r.staffid for r in O.page_slice(records, 25, offset).collect()}
        assert got == {k: v for k, v in ranked.items() if offset < k <= offset + 25}


def test_page_counts_follow_from_the_number_of_rows(spark):
    counts = {n: [tuple(r) for r in O.page_counts(spark.range(n), 5).orderBy("page").collect()] for n in (0, 4, 10, 11)}
    assert counts == {0: [], 4: [(1, 4, 4)], 10: [(1, 5, 5), (2, 5, 10)], 11: [(1, 5, 5), (2, 5, 10), (3, 1, 11)]}


def test_own_query_gives_all_its_pages(spark):
    src = data_dir("sf0.001")
    text = "SELECT id, reg_date FROM registration WHERE province_id = 3 ORDER BY reg_date ASC"
    plain = extract.custom_sql_extract(spark, src, text).collect()
    paged = extract.custom_sql_extract(spark, src, text + " LIMIT %(limit)s OFFSET %(offset)s;").collect()
    ids = {r.id for r in Sources(spark, src).registration.filter("province_id = 3").collect()}
    assert ids and {r.id for r in plain} == ids and sorted(map(repr, paged)) == sorted(map(repr, plain))
