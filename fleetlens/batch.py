"""Batch jobs: each function reads the telemetry tables under ``root`` and
returns one report as a DataFrame (nothing is collected).

``root`` is a folder holding one Parquet file or folder per table. Report
parameters default to the values a fleet-wide daily run uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import availability as av
from fleetlens.operators import collection, configuration, impact, jobs, plan_texts, recovery, scoping, sessions, statements, storage
from fleetlens.operators import workload as wl
from fleetlens.sources.telemetry import Telemetry

AS_OF = av.DEFAULT_AS_OF


def _t(spark: SparkSession, root: str) -> Telemetry:
    return Telemetry(spark, root)


# Sessions ---------------------------------------------------------------

def active_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.active_sessions(_t(spark, root).session_samples)


def wait_summary(spark: SparkSession, root: str) -> DataFrame:
    return sessions.wait_summary(_t(spark, root).session_samples)


def blocked_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.blocked_sessions(_t(spark, root).session_samples)


def top_cpu_sessions(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    return sessions.top_cpu_sessions(_t(spark, root).session_samples, n)


def top_elapsed_sql(spark: SparkSession, root: str, n: int = 20, per_instance: bool = False) -> DataFrame:
    t = _t(spark, root)
    return sessions.top_elapsed_sql(t.session_samples, t.sql_cursors, n, per_instance)


def parallel_queries(spark: SparkSession, root: str) -> DataFrame:
    return sessions.parallel_queries(_t(spark, root).session_samples)


def temp_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.temp_sessions(_t(spark, root).session_samples)


def undo_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.undo_sessions(_t(spark, root).session_samples)


def idle_blockers(spark: SparkSession, root: str) -> DataFrame:
    return sessions.idle_blockers(_t(spark, root).session_samples)


def blocking_chain_roots(spark: SparkSession, root: str) -> DataFrame:
    return sessions.blocking_chain_roots(_t(spark, root).session_samples)


def wait_class_trend(spark: SparkSession, root: str) -> DataFrame:
    return sessions.wait_class_trend(_t(spark, root).session_samples)


def instance_load_balance(spark: SparkSession, root: str) -> DataFrame:
    return sessions.instance_load_balance(_t(spark, root).session_samples)


def container_scope(
    spark: SparkSession, root: str, db: str | None = None, container: str | None = None,
    instances: list[int] | None = None,
) -> DataFrame:
    t = _t(spark, root)
    out = scoping.container_scope(t.session_samples, t.container_states, db, container, instances)
    return out.select(
        "db", "captured_at", "inst_id", "con_id", "sid", "serial_no", "username",
        "status", "sql_id", "event",
    )


def latest_capture(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, root)
    captures = t.captures.filter("view = 'session_samples'")
    out = scoping.latest_capture(t.session_samples, as_of, captures=captures)
    return out.select("db", "captured_at", "inst_id", "sid", "serial_no", "status", "username", "sql_id")


def cpu_by_user(spark: SparkSession, root: str) -> DataFrame:
    return sessions.cpu_by_user(_t(spark, root).session_samples)


def collection_status(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, root)
    views = ("session_samples", "sql_cursors", "instance_states", "container_states", "storage_files")
    return collection.collection_status({v: getattr(t, v) for v in views}, as_of)


# Storage ----------------------------------------------------------------

def datafile_inventory(spark: SparkSession, root: str) -> DataFrame:
    return storage.datafile_inventory(_t(spark, root).storage_files)


def tablespace_usage(spark: SparkSession, root: str) -> DataFrame:
    return storage.tablespace_usage(_t(spark, root).storage_files)


def temp_usage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return storage.temp_usage(t.session_samples, t.storage_files)


def undo_usage(spark: SparkSession, root: str) -> DataFrame:
    return storage.undo_usage(_t(spark, root).storage_files)


def tablespace_growth_forecast(spark: SparkSession, root: str) -> DataFrame:
    return storage.tablespace_growth_forecast(_t(spark, root).storage_files)


def storage_overcommit(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return storage.storage_overcommit(_t(spark, root).storage_files, as_of)


# Availability -----------------------------------------------------------

def instance_overview(spark: SparkSession, root: str) -> DataFrame:
    return av.instance_overview(_t(spark, root).instance_states)


def container_status(spark: SparkSession, root: str) -> DataFrame:
    return av.container_status(_t(spark, root).container_states)


def backup_status(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    return av.backup_status(_t(spark, root).backup_jobs, as_of, days)


def backup_coverage(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return av.backup_coverage(_t(spark, root).backup_jobs, as_of)


def standby_lag(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, root)
    return av.standby_lag(t.archived_logs, t.instance_states, as_of)


def archive_heatmap(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    return av.archive_heatmap(_t(spark, root).log_switches, as_of, days)


def flashback_status(spark: SparkSession, root: str) -> DataFrame:
    """Flashback flag per capture; log details when ``flashback_log`` is collected."""
    from fleetlens.sources.telemetry import read_optional

    return av.flashback_status(_t(spark, root).instance_states, read_optional(spark, root, "flashback_log"))


def instance_restarts(spark: SparkSession, root: str) -> DataFrame:
    return av.instance_restarts(_t(spark, root).instance_states)


def redo_sequence_gaps(spark: SparkSession, root: str) -> DataFrame:
    return av.redo_sequence_gaps(_t(spark, root).log_switches)


def configuration_changes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return configuration.configuration_changes(t.instance_states, t.container_states, t.storage_files)


def restore_chain(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return recovery.restore_chain(_t(spark, root).backup_jobs, as_of)


def recovery_readiness(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, root)
    return recovery.recovery_readiness(t.instance_states, t.backup_jobs, t.flashback_log, t.archived_logs, as_of)


def restore_windows(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return recovery.restore_windows(t.backup_jobs, t.archived_logs)


def incident_timeline(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return impact.incident_timeline(t.instance_states, t.container_states, t.storage_files, t.backup_jobs, t.job_runs, t.sql_stat_deltas, t.snapshots)


# Scheduler jobs ---------------------------------------------------------

def failed_job_runs(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 3) -> DataFrame:
    return jobs.failed_job_runs(_t(spark, root).job_runs, as_of, days)


def job_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return jobs.job_run_summary(_t(spark, root).job_runs)


def job_error_signatures(spark: SparkSession, root: str) -> DataFrame:
    return jobs.job_error_signatures(_t(spark, root).job_runs)


def job_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    return jobs.job_failure_streaks(_t(spark, root).job_runs)


def missed_job_runs(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return jobs.missed_job_runs(_t(spark, root).job_runs, as_of)


# Statements -------------------------------------------------------------

def plan_history(spark: SparkSession, root: str, sql_ids: list[str] | None = None) -> DataFrame:
    """Plan history of ``sql_ids``; without a list, of every statement in
    the history (the ids come from the table itself)."""
    t = _t(spark, root)
    return statements.plan_history(t.sql_stat_deltas, t.snapshots, sql_ids)


def plan_lookup(spark: SparkSession, root: str, sql_ids: list[str] | None = None, as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, root)
    return statements.plan_lookup(sql_ids, t.sql_cursors, t.sql_stat_deltas, as_of, t.cursor_plans, t.history_plans)


def plan_regressions(spark: SparkSession, root: str) -> DataFrame:
    return statements.plan_regressions(_t(spark, root).sql_stat_deltas)


def plan_differences(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return plan_texts.plan_differences(t.sql_stat_deltas, t.cursor_plans, t.history_plans)


def restart_impact(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return impact.restart_impact(t.instance_states, t.sql_stat_deltas, t.snapshots)


def stale_statistics_impact(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, root)
    return impact.stale_statistics_impact(t.job_runs, t.history_plans, t.sql_stat_deltas, as_of)


def new_sql_statements(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    t = _t(spark, root)
    return statements.new_sql_statements(t.sql_stat_deltas, t.snapshots, as_of, days)


def fleet_top_sql(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return statements.fleet_top_sql(_t(spark, root).sql_stat_deltas, n)


def sql_text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return statements.sql_text_fingerprints(_t(spark, root).sql_cursors)


def sql_elapsed_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return statements.sql_elapsed_anomalies(_t(spark, root).sql_stat_deltas)


def approx_distinct_sessions(spark: SparkSession, root: str) -> DataFrame:
    return statements.approx_distinct_sessions(_t(spark, root).session_samples)


def approx_elapsed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return statements.approx_elapsed_quantiles(_t(spark, root).sql_stat_deltas)


def heavy_hitter_statements(spark: SparkSession, root: str) -> DataFrame:
    return statements.heavy_hitter_statements(_t(spark, root).session_samples)


# Workload history -------------------------------------------------------

def _windows(t: Telemetry) -> DataFrame:
    return wl.resolve_requests(t.report_requests, t.container_states, t.snapshots)


def snapshot_window(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return wl.snapshot_window(t.report_requests, t.container_states, t.snapshots)


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    return wl.snapshot_gaps(_t(spark, root).snapshots)


def workload_report(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    t = _t(spark, root)
    return wl.workload_report(_windows(t), t.sql_stat_deltas, top)


def workload_report_global(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    t = _t(spark, root)
    return wl.workload_report_global(_windows(t), t.sql_stat_deltas, top)


def workload_diff(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return wl.workload_diff(_windows(t), t.sql_stat_deltas)


def workload_diff_global(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return wl.workload_diff_global(_windows(t), t.sql_stat_deltas)


def sql_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return wl.sql_report(_windows(t), t.sql_stat_deltas)


def activity_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return wl.activity_report(wl.activity_requests(t.report_requests, t.container_states), t.session_samples)


def activity_report_global(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return wl.activity_report_global(
        wl.activity_requests(t.report_requests, t.container_states), t.session_samples
    )


def activity_breakdown(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return wl.activity_breakdown(wl.activity_requests(t.report_requests, t.container_states), t.session_samples)


def advisor_finding_summary(spark: SparkSession, root: str) -> DataFrame:
    return wl.advisor_finding_summary(_t(spark, root).advisor_tasks)


def advisor_reports(spark: SparkSession, root: str) -> DataFrame:
    """Advisor task names per resolved request; stored findings when
    ``advisor_tasks`` is collected."""
    from fleetlens.sources.telemetry import read_optional

    t = _t(spark, root)
    return wl.advisor_reports(_windows(t), t.instance_states, read_optional(spark, root, "advisor_tasks"))


def report_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Document list of every request. The resolved requests (a few rows
    per request) feed eight branches, so they are materialized once."""
    from fleetlens.functions.checkpoint import cut_lineage

    t = _t(spark, root)
    act = cut_lineage(wl.activity_requests(t.report_requests, t.container_states))
    return wl.report_manifest(cut_lineage(_windows(t)), act, t.instance_states)


# Multi-report jobs and models -------------------------------------------

def fleet_health_digest(spark: SparkSession, root: str) -> DataFrame:
    from fleetlens.plans.digest import fleet_health_digest as digest

    t = _t(spark, root)
    return digest(t.log_switches, t.backup_jobs, t.job_runs, t.session_samples, t.storage_files)


def workload_forecast(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    from fleetlens.operators.forecast import workload_forecast as fc

    t = _t(spark, root)
    return fc(t.sql_stat_deltas, t.snapshots, t.log_switches, days)


def redo_rate_anomalies(spark: SparkSession, root: str) -> DataFrame:
    from fleetlens.operators.forecast import redo_rate_anomalies as ra

    return ra(_t(spark, root).log_switches)


def _work_dir(spark: SparkSession, name: str, root: str) -> str:
    from fleetlens.streaming.jobs import default_state_dir

    return default_state_dir(spark, name, root)


def report_request_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every requested report document under ``out_dir`` (default: a
    folder under the session's checkpoint folder) and return the per-request
    outcome."""
    from fleetlens.plans.report_batch import report_request_batch as run

    from fleetlens.sources.telemetry import read_optional

    t = _t(spark, root)
    out = out_dir or _work_dir(spark, "report_documents", root)
    return run(t.report_requests, t.container_states, t.snapshots, t.sql_stat_deltas,
               t.session_samples, t.instance_states, out, read_optional(spark, root, "advisor_tasks"))


def telemetry_ingest(spark: SparkSession, root: str, store_dir: str | None = None,
                     batch_id: str = "batch", fmt: str = "parquet") -> DataFrame:
    """Ingest the tables under ``root`` as one export batch into stores."""
    from fleetlens.sources.ingest import telemetry_ingest as ingest

    return ingest(spark, root, store_dir or _work_dir(spark, "stores", root), batch_id, fmt)


def history_upsert(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Merge the archived-log export under ``root`` into the kept history and
    return its current rows."""
    from fleetlens.sources.history import HistoryStore

    store = HistoryStore(store_dir or _work_dir(spark, "archived_logs_history", root), "archived_logs")
    store.merge(_t(spark, root).archived_logs)
    return store.current(spark)


def workload_archive(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Load the statement deltas under ``root`` into the workload archive and
    return its daily totals."""
    from fleetlens.sources.archive import WorkloadArchive

    t = _t(spark, root)
    archive = WorkloadArchive(store_dir or _work_dir(spark, "workload_archive", root))
    archive.load(t.sql_stat_deltas, t.snapshots)
    return archive.read(spark)


def archive_rate_stream(spark: SparkSession, root: str) -> DataFrame:
    from fleetlens.streaming.jobs import archive_rate_stream as run

    return run(spark, root)


def standby_lag_stream(spark: SparkSession, root: str) -> DataFrame:
    from fleetlens.streaming.jobs import standby_lag_stream as run

    return run(spark, root)


def capture_refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    from fleetlens.streaming.jobs import capture_refresh_stream as run

    return run(spark, root)


def storage_refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    from fleetlens.streaming.jobs import storage_refresh_stream as run

    return run(spark, root)


def job_failure_stream(spark: SparkSession, root: str) -> DataFrame:
    from fleetlens.streaming.jobs import job_failure_stream as run

    return run(spark, root)


def logon_rate_stream(spark: SparkSession, root: str) -> DataFrame:
    from fleetlens.streaming.jobs import logon_rate_stream as run

    return run(spark, root)


def tablespace_full_alerts(spark: SparkSession, root: str, as_of: str = AS_OF, threshold: float = 85.0) -> DataFrame:
    return storage.tablespace_full_alerts(_t(spark, root).storage_files, as_of, threshold)
