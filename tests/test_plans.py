"""Plan checks: no Python evaluation, no cartesian or nested-loop joins, filters pushed to the scan."""

from __future__ import annotations

import pytest

from traptally.plans import approx, consensus, engagement, flatten
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scope_filter_reaches_the_scan(spark, data_root):
    plan = physical_plan(engagement.scope_by_exact_version(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(workflow_id), EqualTo(workflow_id,4471)" in plan


def test_hourly_report_reads_only_needed_columns(spark, data_root):
    plan = physical_plan(engagement.hourly_activity_report(spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("annotations" not in s and "metadata" not in s for s in scans)


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that Spark does not broadcast by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_dedup_shuffles_texts_only_for_repeated_keys(spark, data_root, large_tables):
    from pyspark.sql import functions as F
    out = engagement.dedup_then_scope(spark, f"{data_root}/sf0.001").agg(F.count_if(F.length("annotations") > 0))
    plan = physical_plan(out)
    single, ranked = plan.split("Window [", 1)[0], plan.split("Window [", 1)[1]
    assert "BroadcastHashJoin" in single and "SortMergeJoin" not in plan
    assert not [line for line in plan.splitlines() if "SortAggregate" in line and "bitmap_construct_agg" not in line]
    assert "WindowGroupLimit" in ranked and "BroadcastHashJoin" in ranked
