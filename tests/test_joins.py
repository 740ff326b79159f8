"""Tables that grow with the registrations are shuffled to each other, however small their files are."""

import pytest

from traintrack import schemas as S
from traintrack.plans import extract as E
from traintrack.plans import load as L
from traintrack.plans import reports as R
from traintrack.sources.tables import Sources


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A source folder in which every table has one made-up row."""
    folder = str(tmp_path_factory.mktemp("sources"))
    for name, columns in S.SOURCE_COLUMNS.items():
        row = spark.createDataFrame([(1, *[None] * (len(columns) - 1))], S.source_schema(name))
        row.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    target = spark.createDataFrame([(1, *[None] * (len(S.TARGET_COLUMNS) - 1))], S.target_schema())
    target.coalesce(1).write.parquet(f"{folder}/capacity_building.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark, folder):
    return {name: Sources(spark, folder).table(name) for name in S.SOURCE_TABLES}


def shuffled_joins(df, capsys) -> int:
    df.explain()
    return capsys.readouterr().out.count("SortMergeJoin")


@pytest.mark.parametrize(
    ("job", "joins"),
    [
        (E.custom_sql_extract, 4),
        (E.extract_counts, 4),
        (R.repeat_training_retention, 3),
        (R.test_coverage_by_staff_type, 4),
        (R.province_training_funnel, 4),
        (L.target_change_set, 5),
    ],
)
def test_jobs_shuffle_test_scores(spark, folder, capsys, job, joins):
    assert shuffled_joins(job(spark, folder), capsys) == joins
