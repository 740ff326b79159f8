"""Physical plans: no Python in the hot path, pruned scans, partial per-key limits."""

from tests.conftest import data_dir
from traintrack.operators import extract as X
from traintrack.plans import load, reports
from traintrack.sources.tables import Sources


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_stays_in_the_jvm(spark):
    p = plan(X.training_records_from(Sources(spark, data_dir("sf0.01"))))
    assert "Python" not in p and "ArrowEval" not in p and "BatchEval" not in p


def test_scans_read_only_needed_columns(spark):
    p = plan(reports.registrations_by_period(spark, data_dir("sf0.01")))
    assert "first_name" not in p and "nrc" not in p


def test_message_decode_parses_once_per_row(spark):
    p = plan(load.validate_records(spark, data_dir("sf0.001")))
    assert p.count("from_json(") <= 2
