"""Hand-computed cases of the reports on changes, recovery and collection."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.operators import collection, configuration, jobs, plan_texts, recovery, scoping, sessions, statements
from fleetlens.operators import workload as wl
from fleetlens.sources.schemas import OPTIONAL_TABLES
from tests.tables import make, session, ts

LINES = OPTIONAL_TABLES["cursor_plans"]


def delta(sql_id: str, plan: int, snap: int, elapsed: int) -> dict:
    return dict(db="D", dbid=1, inst_id=1, con_id=3, snap_id=snap, sql_id=sql_id, plan_hash_value=plan, executions_delta=1, elapsed_time_delta=elapsed)


def test_lines_that_only_one_plan_has(spark):
    deltas = make(spark, "sql_stat_deltas", [delta("q", 1, 1, 10), delta("q", 2, 2, 90), delta("untold", 1, 1, 10), delta("untold", 3, 2, 90)])
    cached = spark.createDataFrame([("D", 3, "q", 1, 1, "SELECT  "), ("D", 3, "q", 1, 2, " INDEX"), ("D", 4, "q", 1, 5, " INDEX "), ("D", 3, "untold", 1, 1, "SELECT")], LINES)
    kept = spark.createDataFrame([("D", 3, "q", 2, 1, "SELECT"), ("D", 3, "q", 2, 2, " FULL"), ("D", 3, "q", 2, 3, "INDEX")], LINES)
    want = [("q", " FULL", "latest", 2, 2), ("q", " INDEX", "best", 1, 2), ("q", "INDEX", "latest", 2, 3)]
    for tables in ((cached, kept), (kept, cached.union(cached))):
        rows = plan_texts.plan_differences(deltas, *tables).collect()
        assert sorted((r.sql_id, r.line, r.plan, r.plan_hash_value, r.line_no) for r in rows) == want


def test_plan_lookup_returns_lines(spark):
    cached = dict(db="D", captured_at="2024-03-05 10:00:00", inst_id=1, con_id=3, child_number=0, executions=1, elapsed_time_us=1)
    cursors = make(spark, "sql_cursors", [dict(cached, sql_id="a", plan_hash_value=1), dict(cached, sql_id="b", plan_hash_value=2), dict(cached, sql_id="c", plan_hash_value=3)])
    deltas = make(spark, "sql_stat_deltas", [delta("old", 4, 1, 1)])
    now = spark.createDataFrame([("D", 3, "a", 1, 1, "x"), ("D", 3, "a", 1, 2, "y"), ("D", 3, "a", 1, 2, "y")], LINES)
    then = spark.createDataFrame([("D", 3, "a", 1, 1, "stale"), ("D", 3, "b", 2, 1, "z"), ("D", 3, "old", 4, 1, "w")], LINES)
    rows = statements.plan_lookup(None, cursors, deltas, cursor_plans=now, history_plans=then).collect()
    assert sorted((r.sql_id, r.plan_source, r.text_source or "", r.line_no or 0, r.line or "") for r in rows) == [
        ("a", "cursor_cache", "cursor_cache", 1, "x"), ("a", "cursor_cache", "cursor_cache", 2, "y"),
        ("b", "cursor_cache", "history", 1, "z"), ("c", "cursor_cache", "", 0, ""), ("old", "history", "history", 1, "w"),
    ]


def test_an_item_vanishes_and_returns(spark):
    at = [f"2024-03-0{d} 00:00:00" for d in range(1, 6)]
    container = lambda d, name, mode, con=3: dict(db="D", captured_at=at[d], inst_id=1, con_id=con, dbid=con, name=name, open_mode=mode)
    containers = [container(0, "P", "OPEN"), container(0, "Q", "OPEN", 4), container(1, "Q", "OPEN", 4), container(2, "Q", "OPEN", 4), container(2, "P", "OPEN"), container(3, "P", "MOUNTED"), container(3, "P", "OPEN"), container(4, "P", "OPEN")]
    changes = configuration.configuration_changes(make(spark, "instance_states", []), make(spark, "container_states", containers), make(spark, "storage_files", []))
    got = sorted((r.captured_at, r.previous_at, r.item, r.change, r.old_value, r.new_value) for r in changes.collect())
    assert got == [
        (ts(at[1]), ts(at[0]), "P", "removed", "OPEN", None),
        (ts(at[2]), ts(at[1]), "P", "added", None, "OPEN"),
        (ts(at[3]), ts(at[2]), "P", "changed", "OPEN", "MOUNTED"),
        (ts(at[3]), ts(at[2]), "Q", "removed", "OPEN", None),
        (ts(at[4]), ts(at[3]), "P", "changed", "MOUNTED", "OPEN"),
    ]


def test_settings_differ_from_null(spark):
    instance = dict(db="D", inst_id=1, instance_name="d", host_name="h", startup_time="2024-03-01 00:00:00", status="OPEN", thread_no=1, db_name="D", database_role="PRIMARY")
    rows = [dict(instance, captured_at=f"2024-03-0{d} 00:00:00", flashback_on=f) for d, f in ((1, None), (2, "YES"), (3, "YES"), (4, None))]
    changes = configuration.configuration_changes(make(spark, "instance_states", rows * 2), make(spark, "container_states", []), make(spark, "storage_files", []))
    assert sorted((r.captured_at.day, r.item, r.change, r.old_value, r.new_value) for r in changes.collect()) == [(2, "flashback_on", "changed", None, "YES"), (4, "flashback_on", "changed", "YES", None)]


def test_cpu_is_the_growth_of_counters(spark):
    day = lambda counters, **kw: [session(captured_at=f"2024-03-05 1{i}:00:00", cpu_used_centis=c, **kw) for i, c in enumerate(counters)]
    rows = day([500, 800, 700, 900]) * 2 + day([100, 150], sid=2, logon_time="2024-03-04 23:00:00") + day([7, None], sid=3, username=None)
    got = sessions.cpu_by_user(make(spark, "session_samples", rows)).collect()
    assert [(r.db, r.day, r.username, r.cpu_sec, r.sessions) for r in got] == [("DB1", dt.date(2024, 3, 5), "APP", 10.5, 2)]


def backup(recid: int, kind: str, start: str, status: str = "COMPLETED", **kw) -> dict:
    return dict(dict(db="D", session_recid=recid, session_stamp=recid, input_type=kind, status=status, start_time=f"2024-03-{start}", end_time=f"2024-03-{start}", collected_at="2024-03-31 00:00:00"), **kw)


@pytest.mark.parametrize("increments", [True, False])
def test_backups_to_restore_from(spark, increments):
    rows = [
        backup(1, "DB FULL", "01 00:00:00"), backup(2, "DB FULL", "10 00:00:00"), backup(3, "DB FULL", "10 00:00:00"), backup(4, "DB FULL", "20 00:00:00", "FAILED"),
        backup(5, "ARCHIVELOG", "09 00:00:00"), backup(6, "ARCHIVELOG", "10 00:00:00"), backup(7, "ARCHIVELOG", "14 00:00:00"),
        backup(8, "DB FULL", "25 00:00:00", collected_at="2024-03-26 00:00:00"), backup(8, "DB FULL", "25 00:00:00", "FAILED"),
        backup(9, "CONTROLFILE", "15 00:00:00"), backup(10, "ARCHIVELOG", "01 00:00:00", db="without"),
    ]
    if increments:
        rows += [backup(11, "DB INCR", "12 00:00:00"), backup(12, "DB INCR", "13 00:00:00"), backup(13, "DB INCR", "10 00:00:00"), backup(14, "DB INCR", "30 00:00:00", end_time=None)]
    got = sorted((r.session_recid, r.step) for r in recovery.restore_chain(make(spark, "backup_jobs", rows * 2)).collect())
    logs = [(7, "archivelog")] if increments else [(6, "archivelog"), (7, "archivelog")]
    assert got == [(3, "full"), *logs, *([(11, "incremental"), (12, "incremental")] if increments else [])]


def test_breakdown_adds_up_to_the_activity_report(spark):
    at = [f"2024-03-05 10:{m}:00" for m in ("00", "15", "30", "45")]
    rows = [session(captured_at=at[i % 4], sid=i, inst_id=1 + i % 2, module=m, sql_id=q, event=e) for i, (m, q, e) in enumerate([(None, "a", "x"), ("", "a", "y"), (" ", "b", "x"), ("m", None, "x"), ("m ", "a", "y"), ("m", "b", "x")])]
    rows += [session(captured_at=t, sid=90, inst_id=i, status="INACTIVE") for t in at for i in (1, 2)]
    requests = make(spark, "report_requests", [
        dict(request_id=i, kind="ASH", db="DB1", container=" cdb$root", instances=n, begin_time="2024-03-05 10:00:00", end_time="2024-03-05 10:40:00", requested_by="u", requested_at="2024-03-06 00:00:00")
        for i, n in ((1, None), (2, "2"), (3, "none"))
    ])
    containers = make(spark, "container_states", [dict(db="DB1", captured_at=at[0], inst_id=1, con_id=1, dbid=1, name="CDB$ROOT", open_mode="OPEN")])
    act = wl.activity_requests(requests, containers)
    samples = make(spark, "session_samples", rows * 2)
    whole: dict[tuple, int] = {}
    for r in wl.activity_report(act, samples).collect():
        whole[r.request_id, r.inst_id] = whole.get((r.request_id, r.inst_id), 0) + r.samples
    parts: dict[tuple, int] = {}
    got = wl.activity_breakdown(act, samples).collect()
    for r in got:
        parts[r.request_id, r.inst_id, r.dimension] = parts.get((r.request_id, r.inst_id, r.dimension), 0) + r.samples
    assert set(whole) == {(1, 1), (1, 2), (2, 2)}
    assert parts == {(*k, d): n for k, n in whole.items() for d in ("sql_id", "wait_class", "module", "username")}
    # Three captures fall into the window.
    modules = {r.value: (r.samples, round(r.pct_activity, 2), round(r.avg_active, 2)) for r in got if (r.request_id, r.inst_id, r.dimension) == (1, 1, "module")}
    assert modules == {None: (2, 66.67, 0.67), "m ": (1, 33.33, 0.33)}


def test_findings_with_and_without_impact(spark):
    # Made-up findings in the form the advisor stores them.
    one = "Summary\nFinding 1: Row lock waits \r\nImpact: 20% of activity, 1.5 sessions\nFinding 2: Commits\nFinding 3: Commits\nImpact: 40.5% of activity, 3 sessions\n"
    tasks = [("D", "ADDM:1_1_7", one), ("D", "ADDM:1_1_7", one), ("E", "ADDM:2_1_7", "Finding 9: Row lock waits"), ("E", "ADDM:2_7", one), ("E", "ADDM:2_2_7", None)]
    rows = wl.advisor_finding_summary(spark.createDataFrame(tasks, OPTIONAL_TABLES["advisor_tasks"])).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [("Commits", 1, 2, 1, 1, 40.5, 40.5), ("Row lock waits", 2, 2, 2, 2, 20.0, 20.0)]


def test_an_empty_newest_capture_stays_empty(spark):
    samples = make(spark, "session_samples", [session(), session(db="DB2")])
    captures = spark.createDataFrame([("DB1", ts("2024-03-05 11:00:00")), ("DB2", ts("2024-04-05 11:00:00"))], "db string, captured_at timestamp_ntz")
    assert {r.db for r in scoping.latest_capture(samples, "2024-04-01 00:00:00").collect()} == {"DB1", "DB2"}
    assert {r.db for r in scoping.latest_capture(samples, "2024-04-01 00:00:00", captures=captures).collect()} == {"DB2"}


def test_views_that_were_never_collected(spark):
    samples = make(spark, "session_samples", [session(), session(captured_at="2024-03-05 16:00:00"), session(captured_at="2024-03-05 12:00:00")] * 2)
    rows = collection.collection_status({"sessions": samples, "files": make(spark, "storage_files", [])}, "2024-03-06 00:00:00").orderBy("view").collect()
    assert [tuple(r) for r in rows] == [("DB1", "files", None, None, 0, None), ("DB1", "sessions", ts("2024-03-05 16:00:00"), 8.0, 3, 4.0)]


def test_a_job_that_stopped(spark):
    run = lambda i, day, owner="O": dict(log_id=i, db="D", con_id=3, owner=owner, job_name="J", log_date=f"2024-03-0{day} 00:00:00", status="FAILED", collected_at="2024-03-09 00:00:00")
    runs = make(spark, "job_runs", [run(1, 1), run(2, 2), run(3, 4), run(3, 4), run(4, 1, "o"), run(5, 2, "o"), run(6, 1, "single")])
    for day, silent, stopped in ((7, 72.0, True), (6, 48.0, False)):
        got = {r.owner: (r.runs, r.hours_silent, r.longest_gap_hours, r.stopped) for r in jobs.missed_job_runs(runs, f"2024-03-0{day} 00:00:00").collect()}
        assert got["O"] == (3, silent, 48.0, stopped)
        assert got["o"] == (2, 24.0 * (day - 2), 24.0, False) and got["single"] == (1, 24.0 * (day - 1), None, False)
