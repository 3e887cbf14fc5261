"""Hand-computed cases: each states a figure worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.operators import availability as av
from fleetlens.operators import sessions, storage
from fleetlens.operators import workload as wl
from tests.tables import make, session, ts


def test_active_sessions_program_and_minutes(spark):
    df = make(spark, "session_samples", [
        session(sid=1, program="app", module=None, last_call_et=90),
        session(sid=2, wait_class=None),
        session(sid=3, wait_class="Idle"),
        session(sid=1, program="app", module=None, last_call_et=90),
    ])
    rows = sessions.active_sessions(df).collect()
    assert len(rows) == 1
    assert rows[0].program == "app" and rows[0].last_call_min == 1.5


def test_archive_heatmap_hours(spark):
    rows = [
        dict(db="D", inst_id=1, thread_no=1, sequence_no=s, first_time=t, collected_at=t)
        for s, t in [(1, "2024-03-30 00:10:00"), (2, "2024-03-30 00:50:00"), (3, "2024-03-30 23:59:00")]
    ] + [dict(db="D", inst_id=1, thread_no=2, sequence_no=9, first_time="2024-03-30 05:00:00",
              collected_at="2024-03-30 05:00:00")]
    out = av.archive_heatmap(make(spark, "log_switches", rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.total, r.h0, r.h23, r.avg_per_hour, r.weekday) == (3, 2, 1, 0.13, "Saturday")
    assert sum(r[f"h{h}"] for h in range(24)) == 3


def test_backup_status_midnight_edge(spark):
    rows = [
        dict(db="D", session_recid=1, session_stamp=1, input_type="DB FULL", status="COMPLETED",
             start_time="2024-01-24 00:00:00", collected_at="2024-01-25 00:00:00", output_bytes=1048576),
        dict(db="D", session_recid=2, session_stamp=2, input_type="DB FULL", status="COMPLETED",
             start_time="2024-01-24 00:00:01", collected_at="2024-01-25 00:00:00", output_bytes=1572864),
        dict(db="D", session_recid=3, session_stamp=3, input_type="ARCHIVELOG", status="COMPLETED",
             start_time="2024-01-30 00:00:01", collected_at="2024-01-31 00:00:00"),
    ]
    out = av.backup_status(make(spark, "backup_jobs", rows), "2024-01-31 12:00:00", 7).collect()
    assert [(r.session_recid, r.weekday, r.output_mb) for r in out] == [(2, "Wednesday", 1.5)]


def test_standby_lag_example(spark):
    inst = make(spark, "instance_states", [
        dict(db="D", captured_at="2024-03-10 00:00:00", inst_id=1, instance_name="d1", host_name="db1.example.org",
             startup_time="2024-03-01 00:00:00", status="OPEN", thread_no=1, db_name="DBX", database_role="PRIMARY"),
        dict(db="D", captured_at="2024-03-10 00:00:00", inst_id=2, instance_name="d2", host_name="db2",
             startup_time="2024-03-01 00:00:00", status="OPEN", thread_no=2, db_name="DBX", database_role="PRIMARY"),
    ])
    logs = [
        dict(db="D", dest_id=1, thread_no=1, sequence_no=105, applied="NO", archived="YES", collected_at="2024-03-09 00:00:00"),
        dict(db="D", dest_id=2, thread_no=1, sequence_no=100, applied="YES", archived="YES",
             completion_time="2024-03-08 10:00:00", collected_at="2024-03-09 00:00:00"),
        dict(db="D", dest_id=1, thread_no=2, sequence_no=50, applied="NO", archived="YES", collected_at="2024-03-09 00:00:00"),
    ]
    out = {r.inst_id: r for r in av.standby_lag(make(spark, "archived_logs", logs), inst).collect()}
    assert out[1].hostname == "DB1" and out[1].log_gap == 5 and out[2].log_gap is None
    assert out[1].last_applied == out[2].last_applied == ts("2024-03-08 10:00:00")


def _file(**kw):
    base = dict(db="D", captured_at="2024-03-10 00:00:00", con_id=3, file_type="DATA", tablespace_name="USERS",
                contents="PERMANENT", extent_management="LOCAL", file_name="/u01/f.dbf", status="AVAILABLE",
                autoextensible="NO", maxbytes=0, block_size=8192)
    base.update(kw)
    return base


def test_tablespace_usage_example(spark):
    mb = 1048576
    files = make(spark, "storage_files", [
        _file(file_id=1, bytes=100 * mb, autoextensible="YES", maxbytes=400 * mb, free_bytes=50 * mb),
        _file(file_id=2, bytes=100 * mb),
        _file(file_id=3, bytes=100 * mb, tablespace_name="EMPTY"),
        _file(file_id=4, file_type="TEMP", tablespace_name="TEMP", contents="TEMPORARY", bytes=100 * mb),
    ])
    out = {r.tablespace_name: r for r in storage.tablespace_usage(files).collect()}
    u = out["USERS"]
    assert (u.allocated_mb, u.used_mb, u.free_mb, u.max_mb, u.pct_used, u.pct_max, u.files) == (
        200.0, 150.0, 50.0, 500.0, 75.0, 30.0, 2)
    assert out["EMPTY"].pct_used == 100.0 and "TEMP" not in out


def test_temp_usage_two_instances(spark):
    mb = 1048576
    files = make(spark, "storage_files", [
        _file(db="DB1", file_id=1, file_type="TEMP", tablespace_name="TEMP", contents="TEMPORARY", bytes=100 * mb,
              captured_at="2024-03-05 00:00:00"),
        _file(db="DB1", file_id=1, file_type="TEMP", tablespace_name="TEMP", contents="TEMPORARY", bytes=300 * mb,
              captured_at="2024-03-09 00:00:00"),
    ])
    samples = make(spark, "session_samples", [
        session(inst_id=1, sid=5, temp_tablespace="TEMP", temp_blocks=640),
        session(inst_id=2, sid=5, temp_tablespace="TEMP", temp_blocks=640),
    ])
    r = storage.temp_usage(samples, files).collect()
    assert [(x.total_mb, x.used_mb, x.free_mb) for x in r] == [(100.0, 10.0, 90.0)]


def test_top_cpu_same_sid_on_two_instances(spark):
    df = make(spark, "session_samples", [
        session(inst_id=1, sid=7, cpu_used_centis=500), session(inst_id=2, sid=7, cpu_used_centis=900),
        session(inst_id=1, sid=8, username="SYS", cpu_used_centis=10000),
    ])
    out = sorted((r.inst_id, r.cpu_sec, r.rank) for r in sessions.top_cpu_sessions(df).collect())
    assert out == [(1, 5.0, 1), (2, 9.0, 1)]


def test_top_elapsed_zero_executions_and_cut(spark):
    rows, curs = [], []
    for i in range(25):
        rows.append(session(inst_id=1, sid=i, sql_id=f"s{i}", sql_child_number=0, command=3))
        curs.append(dict(db="DB1", captured_at="2024-03-05 10:00:00", inst_id=1, con_id=3, sql_id=f"s{i}",
                         child_number=0, plan_hash_value=1, executions=1, elapsed_time_us=1_000_000 + i))
    rows.append(session(inst_id=2, sid=99, sql_id="slow", sql_child_number=0, command=47))
    curs.append(dict(db="DB1", captured_at="2024-03-05 10:00:00", inst_id=2, con_id=3, sql_id="slow",
                     child_number=0, plan_hash_value=1, executions=0, elapsed_time_us=3_000_000))
    s, c = make(spark, "session_samples", rows), make(spark, "sql_cursors", curs)
    out = sessions.top_elapsed_sql(s, c).collect()
    assert len(out) == 20 and all(r.inst_id == 1 for r in out)
    per = sessions.top_elapsed_sql(s, c, per_instance=True).collect()
    assert len(per) == 21
    slow = [r for r in per if r.sql_id == "slow"][0]
    assert slow.per_exec_sec == 3.0 and slow.command == "47: Other"
    assert [r for r in per if r.sql_id == "s0"][0].command == "Select"


def test_parallel_worker_name(spark):
    df = make(spark, "session_samples", [
        session(sid=12, qc_sid=12, qc_inst_id=None, username="APP", program="app@h"),
        session(sid=40, qc_sid=12, qc_inst_id=1, username="APP", program="srv@h (P001)"),
    ])
    out = {r.sid: r for r in sessions.parallel_queries(df).collect()}
    assert (out[12].role, out[12].qc_sid, out[12].username) == ("QC", 12, "APP")
    assert (out[40].role, out[40].qc_sid, out[40].username) == ("(Slave)", 12, " - p001")


def test_temp_sessions_numeric_sizes(spark):
    df = make(spark, "session_samples", [
        session(sid=1, temp_tablespace="TEMP", temp_blocks=9 * 128),
        session(sid=2, temp_tablespace="TEMP", temp_blocks=10 * 128, username=None),
    ])
    out = sessions.temp_sessions(df).orderBy(F.col("temp_mb").desc()).collect()
    assert [(r.temp_mb, r.username) for r in out] == [(10.0, "(oracle)"), (9.0, "APP")]


def _snaps(spark):
    rows = []
    for sid, end in [(10, "2024-01-02 09:00:00"), (11, "2024-01-02 10:00:00"), (12, "2024-01-02 11:00:00")]:
        e = ts(end)
        rows.append(dict(db="D", dbid=77, inst_id=1, snap_id=sid, begin_interval_time=str(e.replace(hour=e.hour - 1)),
                         end_interval_time=end))
    return make(spark, "snapshots", rows)


def _containers(spark):
    return make(spark, "container_states", [
        dict(db="D", captured_at="2024-01-01 00:00:00", inst_id=1, con_id=3, dbid=77, name="PDB2", open_mode="READ WRITE"),
    ])


def test_snapshot_window_edges(spark):
    reqs = make(spark, "report_requests", [
        dict(request_id=i, kind="AWR", db="D", container=" pdb2 ", begin_time=t, requested_by="x",
             requested_at="2024-01-05 00:00:00")
        for i, t in enumerate(["2024-01-02 09:00:00", "2024-01-02 09:01:00", "2024-01-02 10:30:00", "2024-01-02 11:30:00"])
    ] + [dict(request_id=9, kind="AWR", db="D", container="nope", begin_time="2024-01-02 09:00:00",
              requested_by="x", requested_at="2024-01-05 00:00:00")])
    out = {r.request_id: r for r in wl.snapshot_window(reqs, _containers(spark), _snaps(spark)).collect()}
    assert (out[0].begin_snap, out[0].end_snap, out[0].status) == (10, 11, "ok")
    assert (out[1].begin_snap, out[1].end_snap, out[1].status) == (11, 12, "ok")
    assert (out[2].begin_snap, out[2].status) == (12, "no_end")
    assert (out[3].begin_snap, out[3].status) == (None, "no_begin")
    assert out[9].status == "no_container" and out[9].dbid is None


def _deltas(spark, rows):
    base = dict(db="D", dbid=77, inst_id=1, con_id=3, plan_hash_value=5, executions_delta=1,
                rows_processed_delta=1, cpu_time_delta=0, buffer_gets_delta=10)
    return make(spark, "sql_stat_deltas", [{**base, **r} for r in rows])


def test_workload_report_window_sum(spark):
    reqs = make(spark, "report_requests", [
        dict(request_id=1, kind="AWR", db="D", container="PDB2", begin_time="2024-01-02 09:00:00", n_snaps=2,
             requested_by="x", requested_at="2024-01-05 00:00:00")])
    win = wl.resolve_requests(reqs, _containers(spark), _snaps(spark))
    d = _deltas(spark, [dict(snap_id=s, sql_id="q", elapsed_time_delta=us)
                        for s, us in [(10, 1_000_000), (11, 2_000_000), (12, 4_000_000)]])
    r = wl.workload_report(win, d).collect()
    assert [(x.sql_id, x.elapsed_sec, x.executions, x.pct_elapsed, x.rank) for x in r] == [("q", 6.0, 2, 100.0, 1)]


def test_workload_diff_only_b(spark):
    snaps = _snaps(spark)
    reqs = make(spark, "report_requests", [
        dict(request_id=1, kind="AWR_DIFF", db="D", container="PDB2", begin_time="2024-01-02 09:00:00",
             begin_time_b="2024-01-02 10:00:00", requested_by="x", requested_at="2024-01-05 00:00:00")])
    win = wl.resolve_requests(reqs, _containers(spark), snaps)
    d = _deltas(spark, [dict(snap_id=11, sql_id="a", elapsed_time_delta=1_000_000),
                        dict(snap_id=12, sql_id="a", elapsed_time_delta=3_000_000),
                        dict(snap_id=12, sql_id="b", elapsed_time_delta=5_000_000)])
    out = {r.sql_id: r for r in wl.workload_diff(win, d).collect()}
    assert out["b"].presence == "only_b" and out["b"].pct_change is None and out["b"].elapsed_diff == 5.0
    assert out["a"].presence == "both" and out["a"].pct_change == 200.0


def test_diff_self_comparison_is_zero(spark):
    reqs = make(spark, "report_requests", [
        dict(request_id=1, kind="AWR_DIFF_GLOBAL", db="D", container="PDB2", begin_time="2024-01-02 09:00:00",
             begin_time_b="2024-01-02 09:00:00", requested_by="x", requested_at="2024-01-05 00:00:00")])
    win = wl.resolve_requests(reqs, _containers(spark), _snaps(spark))
    d = _deltas(spark, [dict(snap_id=11, sql_id="a", elapsed_time_delta=7)])
    out = wl.workload_diff_global(win, d).collect()
    assert [(r.elapsed_diff, r.pct_change, r.presence) for r in out] == [(0.0, 0.0, "both")]


def test_manifest_diff_name_uses_each_period(spark):
    snaps = make(spark, "snapshots", [
        dict(db="D", dbid=77, inst_id=1, snap_id=s, begin_interval_time=b, end_interval_time=e)
        for s, b, e in [(1, "2024-01-02 08:00:00", "2024-01-02 09:00:00"), (2, "2024-01-02 09:00:00", "2024-01-02 10:00:00"),
                        (30, "2024-01-03 13:00:00", "2024-01-03 14:00:00"), (31, "2024-01-03 14:00:00", "2024-01-03 15:00:00")]
    ])
    reqs = make(spark, "report_requests", [
        dict(request_id=1, kind="AWR_DIFF", db="D", container="PDB2", instances="1", begin_time="2024-01-02 09:00:00",
             begin_time_b="2024-01-03 14:00:00", requested_by="x", requested_at="2024-01-05 00:00:00")])
    win = wl.resolve_requests(reqs, _containers(spark), snaps)
    act = wl.activity_requests(reqs, _containers(spark))
    inst = make(spark, "instance_states", [])
    names = [r.file_name for r in wl.report_manifest(win, act, inst).collect()]
    assert names == ["awrdiff_PDB2_1_240102_09_10_1_240103_14_15.html"]


def test_tablespace_full_alerts_newest_capture_only(spark):
    mb = 1048576
    files = make(spark, "storage_files", [
        _file(file_id=1, bytes=100 * mb, autoextensible="YES", maxbytes=110 * mb, captured_at="2024-03-10 00:00:00"),
        _file(file_id=1, bytes=100 * mb, autoextensible="YES", maxbytes=200 * mb, captured_at="2024-03-11 00:00:00"),
        _file(file_id=2, bytes=100 * mb, tablespace_name="FULL", captured_at="2024-03-10 00:00:00"),
        _file(file_id=2, bytes=100 * mb, tablespace_name="FULL", captured_at="2024-03-11 00:00:00"),
        _file(file_id=2, bytes=100 * mb, tablespace_name="FULL", captured_at="2024-05-01 00:00:00", free_bytes=50 * mb),
    ])
    out = storage.tablespace_full_alerts(files, "2024-04-01 00:00:00").collect()
    assert [(r.tablespace_name, r.pct_max, r.days_to_full) for r in out] == [("FULL", 100.0, 0.0)]


def test_latest_capture_ignores_later_captures(spark):
    from fleetlens.operators import scoping

    rows = [session(captured_at="2024-03-05 10:00:00", sid=1), session(captured_at="2024-03-05 10:15:00", sid=2),
            session(db="DB2", captured_at="2024-03-05 09:00:00", sid=3)]
    later = rows + [session(captured_at="2024-03-06 10:00:00", sid=9)]
    a = sorted(tuple(r) for r in scoping.latest_capture(make(spark, "session_samples", rows), "2024-03-05 12:00:00").collect())
    b = sorted(tuple(r) for r in scoping.latest_capture(make(spark, "session_samples", later), "2024-03-05 12:00:00").collect())
    assert a == b and [r[4] for r in a] == [2, 3]


def test_container_scope_names_and_lists(spark):
    from fleetlens.operators import scoping

    cons = make(spark, "container_states", [
        dict(db="DB1", captured_at="2024-03-05 00:00:00", inst_id=1, con_id=3, dbid=7, name="Reporting", open_mode="RW"),
        dict(db="DB2", captured_at="2024-03-05 00:00:00", inst_id=1, con_id=4, dbid=8, name="Reporting", open_mode="RW")])
    s = make(spark, "session_samples", [session(sid=1, con_id=3), session(sid=2, con_id=4), session(sid=3, con_id=3, inst_id=2),
                                        session(sid=1, con_id=3), session(db="DB2", sid=5, con_id=4)])
    got = sorted((r.db, r.sid) for r in scoping.container_scope(s, cons, container="  reporting\t").collect())
    assert got == [("DB1", 1), ("DB1", 3), ("DB2", 5)]
    got = sorted((r.db, r.sid) for r in scoping.container_scope(s, cons, db="DB1", container="REPORTING", instances=[2]).collect())
    assert got == [("DB1", 3)]
    assert scoping.container_scope(s, cons, container="nope").count() == 0
    assert scoping.container_scope(s, cons).count() == 4
