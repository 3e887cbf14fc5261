"""Physical plan checks: the shapes that would not survive a large fleet."""

from __future__ import annotations

import inspect
import os

import pytest

from fleetlens import batch
from tests.conftest import data_root

# Jobs that write or run streams are checked by their own tests.
WRITERS = {"report_request_batch", "telemetry_ingest", "history_upsert", "archive_rate_stream",
           "standby_lag_stream", "capture_refresh_stream", "job_failure_stream", "logon_rate_stream",
           "storage_refresh_stream", "workload_archive", "blocking_chain_roots"}
REPORTS = sorted(n for n, f in inspect.getmembers(batch, inspect.isfunction)
                 if f.__module__ == "fleetlens.batch" and not n.startswith("_") and n not in WRITERS)


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", REPORTS)
def test_plan_shape(spark, name):
    plan = plan_of(getattr(batch, name)(spark, os.path.join(data_root(), "sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"
    if name not in ("fleet_top_sql", "advisor_finding_summary"):  # number few rows in the end
        assert "SinglePartition" not in plan, name


def test_filters_and_columns_reach_the_scan(spark):
    root = os.path.join(data_root(), "sf0.01")
    plan = plan_of(batch.active_sessions(spark, root))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,ACTIVE)" in plan
    assert "sql_child_number" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "ReadSchema: struct<db:string,captured_at:timestamp_ntz" in plan
    heat = plan_of(batch.archive_heatmap(spark, root))
    assert "GreaterThanOrEqual(first_time" in heat and "LessThanOrEqual(first_time" in heat


def test_dedup_is_hash_based(spark):
    plan = plan_of(batch.active_sessions(spark, os.path.join(data_root(), "sf0.01")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
