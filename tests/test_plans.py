"""Physical plans: one fact scan with pushed year filters, no Python evaluation, no cross joins."""

from __future__ import annotations

from vitalstar import jobs
from vitalstar.operators import report as R
from vitalstar.sources.tables import read_feed, read_star


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_scans_facts_once_with_year_filter(spark, small_dir):
    df = R.consolidated_report(read_star(spark, small_dir), 3)
    text = _formatted(df)
    fact_scans = [line for line in text.splitlines() if "star_births.parquet" in line]
    assert len(fact_scans) == 1
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year," in text
    assert "Expand" in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_feed_report_reads_only_needed_columns(spark, small_dir):
    text = _formatted(R.feed_consolidated_report(read_feed(spark, small_dir)))
    assert "batch_id" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_checks_have_no_cartesian_products(spark, small_dir):
    for job in (jobs.check_batch_violations, jobs.check_not_null, jobs.check_unique, jobs.audit_stored_star):
        text = _formatted(job(spark, small_dir))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, job.__name__
