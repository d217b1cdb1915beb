"""Physical plans: no Python UDF in the reports, one shared shuffle, pruned and filtered scans."""

import os

import pytest

from ringback.plans import calls, dumps


@pytest.fixture(scope="module")
def static_plans(spark):
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [calls.changedir_count, calls.changedir_flagged, calls.all_except_changedir, calls.changedir_annotated, calls.flag_chains],
)
def test_reports_have_no_python_udf(spark, data_dir, static_plans, job):
    p = plan_text(job(spark, os.path.join(data_dir, "sf0.01")))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_detection_scans_once_and_reuses_its_shuffle(spark, data_dir, static_plans):
    p = plan_text(calls.changedir_flagged(spark, os.path.join(data_dir, "sf0.01")))
    assert p.count("FileScan parquet") == 1
    assert "ReusedExchange" in p
    # No join of the call table with itself: the only join is with the per-slice summary.
    assert p.count("Join") == 1
