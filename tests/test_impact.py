"""Restore windows, restart effects and the workload archive, on made-up rows
whose results are worked out by hand."""

from __future__ import annotations

import os

from fleetlens.operators.impact import incident_timeline, restart_impact
from fleetlens.operators.recovery import restore_windows
from fleetlens.sources.archive import WorkloadArchive
from tests.tables import make, ts


def log(sequence_no, time, thread_no=1, **other):
    return dict(db="D", dest_id=1, thread_no=thread_no, sequence_no=sequence_no, archived="YES", completion_time=f"2024-03-05 {time}", collected_at="2024-03-06 00:00:00") | other


def backup(recid, start, end, **other):
    return dict(db="D", session_recid=recid, session_stamp=1, input_type="DB FULL", status="COMPLETED", start_time=f"2024-03-05 {start}", end_time=f"2024-03-05 {end}", collected_at="2024-03-06 00:00:00") | other


def test_restore_windows_end_at_the_first_missing_log(spark):
    jobs = [backup(1, "01:30:00", "02:10:00"), backup(2, "04:30:00", "05:10:00"), backup(3, "07:30:00", "09:00:00"), backup(4, "01:00:00", "02:00:00", db="E"), backup(5, "01:00:00", "02:00:00", status="FAILED")]
    logs = [log(n, f"0{n}:00:00") for n in (1, 2, 3, 5, 6, 7, 8)] + [log(4, "04:00:00", dest_id=2), log(9, "06:30:00", thread_no=2), log(9, "06:30:00", thread_no=2)]
    got = {r.session_recid: r.restorable_until for r in restore_windows(make(spark, "backup_jobs", jobs), make(spark, "archived_logs", logs)).collect()}
    # The second thread's only log ends the later windows; the first backup ends at the gap before log 4.
    assert got == {1: ts("2024-03-05 03:00:00"), 2: None, 3: None, 4: ts("2024-03-05 02:00:00")}


def test_restart_impact_leaves_out_the_snapshot_across_the_restart(spark):
    states = [dict(db="D", inst_id=1, captured_at=f"2024-03-0{d} 12:00:00", startup_time=s) for d, s in ((4, "2024-03-01 00:00:00"), (6, "2024-03-05 10:30:00"))]
    hours = {1: ("09:00:00", "10:00:00"), 2: ("10:00:00", "11:00:00"), 3: ("11:00:00", "12:00:00")}
    snapshots = [dict(db="D", dbid=7, inst_id=1, snap_id=n, begin_interval_time=f"2024-03-05 {a}", end_interval_time=f"2024-03-05 {b}") for n, (a, b) in hours.items()]
    deltas = [dict(db="D", dbid=7, inst_id=1, con_id=3, snap_id=n, sql_id=q, plan_hash_value=1, executions_delta=2, elapsed_time_delta=e) for n, q, e in ((1, "a", 2_000_000), (2, "a", 90_000_000), (3, "a", 6_000_000), (3, "a", 6_000_000), (3, "b", 1))]
    rows = restart_impact(make(spark, "instance_states", states), make(spark, "sql_stat_deltas", deltas), make(spark, "snapshots", snapshots)).collect()
    assert [(r.sql_id, r.before_sec, r.after_sec, r.ratio) for r in rows] == [("a", 1.0, 3.0, 3.0)]


def test_archive_is_the_same_in_any_order_and_rewrites_touched_days_only(spark, scratch_dir):
    snapshots = [dict(db="D", dbid=7, inst_id=1, snap_id=n, end_interval_time=f"2024-03-0{n} 10:00:00") for n in (1, 2, 3)]
    deltas = [dict(db="D", dbid=7, inst_id=1, con_id=3, snap_id=n, sql_id="a", plan_hash_value=1, executions_delta=n, elapsed_time_delta=500_000) for n in (1, 1, 2, 3)]
    of = lambda numbers: make(spark, "sql_stat_deltas", [d for d in deltas if d["snap_id"] in numbers])
    at = lambda numbers: make(spark, "snapshots", [s for s in snapshots if s["snap_id"] in numbers])
    batches = [(of({1, 3}), at({1})), (of({1, 2}), at({2})), (of(set()), at({3}))]
    results = []
    for name, order in (("a", (0, 1, 2)), ("b", (2, 1, 0, 1, 0))):
        archive = WorkloadArchive(os.path.join(scratch_dir, name))
        for i in order:
            archive.load(*batches[i])
            results.append(sorted((str(r.day), r.executions, r.elapsed_sec) for r in archive.read(spark).collect()))
    whole = [("2024-03-01", 1, 0.5), ("2024-03-02", 2, 0.5), ("2024-03-03", 3, 0.5)]
    assert results[0] == whole[:1] and results[2] == results[-1] == whole
    day = os.path.join(scratch_dir, "a", "totals", "day=2024-03-01")
    before = sorted(os.listdir(day))
    WorkloadArchive(os.path.join(scratch_dir, "a")).load(*batches[2])
    assert sorted(os.listdir(day)) == before


def test_incident_timeline_broadcasts_no_history(spark):
    tables = ("instance_states", "container_states", "storage_files", "backup_jobs", "job_runs", "sql_stat_deltas", "snapshots")
    timeline = incident_timeline(*(make(spark, t, [dict(db="D")]) for t in tables))
    plan = spark._jvm.PythonSQLUtils.explainString(timeline._jdf.queryExecution(), "simple")
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
