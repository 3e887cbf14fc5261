"""Reports without reference SQL, checked against plain Python over the
same rows (read with pyarrow), and their stated laws."""

from __future__ import annotations

import os
import re
import statistics
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetlens import batch
from fleetlens.operators import sessions
from tests.conftest import data_root
from tests.tables import make, session


def rows_of(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_root(), folder, f"{table}.parquet")).to_pylist()


def distinct(rows: list[dict], key: tuple[str, ...]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault(tuple(r[k] for k in key), r)
    return list(seen.values())


def chain_roots(rows):
    node = {(r["db"], r["captured_at"], r["inst_id"], r["sid"]): r for r in rows}
    out = {}
    for k, r in node.items():
        if r["blocking_session"] is None:
            continue
        db, cap = k[0], k[1]
        seen = {k}
        cur = r
        depth = 0
        while True:
            t = (db, cap, cur["blocking_instance"] if cur["blocking_instance"] is not None else cur["inst_id"],
                 cur["blocking_session"])
            depth += 1
            if t in seen:
                out[k] = (None, None, None, None, True)
                break
            if t not in node:
                out[k] = (t[2], t[3], False, depth, False)
                break
            nxt = node[t]
            if nxt["blocking_session"] is None:
                out[k] = (t[2], t[3], True, depth, False)
                break
            seen.add(t)
            cur = nxt
    return out


def _chains(df):
    return {(r.db, r.captured_at, r.inst_id, r.sid): (r.root_inst_id, r.root_sid, r.root_present, r.depth, r.in_cycle)
            for r in sessions.blocking_chain_roots(df).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_blocking_chain_roots_matches_walk(spark, folder):
    rows = distinct(rows_of(folder, "session_samples"), ("db", "captured_at", "inst_id", "sid"))
    got = _chains(batch.Telemetry(spark, os.path.join(data_root(), folder)).session_samples)
    assert got == chain_roots(rows)


def test_blocking_chain_shapes(spark):
    # Made-up sessions: a chain 1->2->3, a cycle 4->5->4, a tail 6->4, a missing blocker, a cross-instance link.
    s = [session(sid=1, blocking_session=2), session(sid=2, blocking_session=3), session(sid=3),
         session(sid=4, blocking_session=5), session(sid=5, blocking_session=4), session(sid=6, blocking_session=4),
         session(sid=7, blocking_session=99), session(sid=8, blocking_session=1, blocking_instance=2),
         session(sid=1, inst_id=2, blocking_session=3, blocking_instance=1), session(sid=9, blocking_session=9)]
    got = {k[3] if k[2] == 1 else ("i2", k[3]): v for k, v in _chains(make(spark, "session_samples", s)).items()}
    assert got[1] == (1, 3, True, 2, False)
    assert got[2] == (1, 3, True, 1, False)
    assert got[4] == got[5] == got[6] == got[9] == (None, None, None, None, True)
    assert got[7] == (1, 99, False, 1, False)
    assert got[8] == (1, 3, True, 2, False)


def streaks(rows):
    cur = {}
    for r in rows:
        k = r["log_id"]
        if k not in cur or r["collected_at"] > cur[k]["collected_at"]:
            cur[k] = r
    jobs = defaultdict(list)
    for r in cur.values():
        jobs[(r["db"], r["con_id"], r["owner"], r["job_name"])].append(r)
    out = {}
    for j, rs in jobs.items():
        rs.sort(key=lambda r: (r["log_date"], r["log_id"]))
        best, run, start = None, 0, None
        for r in rs:
            if r["status"] == "FAILED":
                if run == 0:
                    start = r["log_date"]
                run += 1
                if best is None or run > best[0]:
                    best = (run, start, r["log_date"])
            else:
                run = 0
        if best:
            out[j] = (best[0], best[1], best[2], run)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_failure_streaks_matches_scan(spark, folder):
    got = {(r.db, r.con_id, r.owner, r.job_name): (r.longest_streak, r.streak_start, r.streak_end, r.current_streak)
           for r in batch.job_failure_streaks(spark, os.path.join(data_root(), folder)).collect()}
    assert got == streaks(rows_of(folder, "job_runs"))


def py_fingerprint(text):
    if text is None:
        return None
    t = re.sub(r"'[^']*(?:''[^']*)*'", "?", text)
    t = re.sub(r"(?<![^\W\d_])(?<![0-9_$#:])[0-9]+(?:\.[0-9]+)?", "?", t)
    t = re.sub(r"[ \t\n\x0b\f\r]+", " ", t).strip(" ")
    return t.upper()


def test_fingerprints_match_python(spark):
    rows = rows_of("sf0.01", "sql_cursors")
    groups = defaultdict(lambda: [set(), set(), set()])
    for r in rows:
        g = groups[py_fingerprint(r["sql_fulltext"])]
        g[0].add(r["sql_id"]), g[1].add(r["db"]), g[2].add((r["db"], r["inst_id"], r["sql_id"], r["child_number"]))
    want = {k: (len(a), len(b), len(c)) for k, (a, b, c) in groups.items()}
    got = {r.fingerprint: (r.sql_ids, r.databases, r.cursors)
           for r in batch.sql_text_fingerprints(spark, os.path.join(data_root(), "sf0.01")).collect()}
    assert got == want


def test_fingerprint_laws(spark):
    from pyspark.sql import functions as F

    from fleetlens.operators.statements import fingerprint

    texts = ["select * from t where a = 'x''y' and b = 12.5", "SELECT  *\n FROM t WHERE a = 'zz' AND b = 7",
             "select col1, :1, t$2 from t#3 where x=.5", "select ? from dual"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(fingerprint(F.col("t"))).collect()]
    assert got[0] == got[1] == "SELECT * FROM T WHERE A = ? AND B = ?"
    assert got[2] == "SELECT COL1, :1, T$2 FROM T#3 WHERE X=.?"
    assert got[3] == "SELECT ? FROM DUAL"


def test_approx_distinct_sessions_within_bound(spark):
    rows = rows_of("sf0.01", "session_samples")
    exact = defaultdict(set)
    for r in rows:
        exact[(r["db"], r["captured_at"].date())].add((r["inst_id"], r["sid"], r["serial_no"], r["logon_time"]))
    got = {(r.db, r.day): r.sessions_est for r in batch.approx_distinct_sessions(spark, os.path.join(data_root(), "sf0.01")).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


def test_approx_quantiles_rank_error(spark):
    rows = distinct(rows_of("sf0.01", "sql_stat_deltas"),
                    ("db", "dbid", "inst_id", "con_id", "snap_id", "sql_id", "plan_hash_value"))
    vals = defaultdict(list)
    for r in rows:
        if r["executions_delta"] and r["executions_delta"] > 0:
            vals[r["sql_id"]].append(r["elapsed_time_delta"] / 1e6 / r["executions_delta"])
    got = {r.sql_id: r for r in batch.approx_elapsed_quantiles(spark, os.path.join(data_root(), "sf0.01")).collect()}
    assert set(got) == set(vals)
    for sid, vs in vals.items():
        vs.sort()
        n = len(vs)
        assert got[sid].samples == n
        tol = -(-n // 100)
        for q, v in ((0.5, got[sid].p50), (0.95, got[sid].p95), (0.99, got[sid].p99)):
            exact_rank = next(i for i, x in enumerate(vs, 1) if i / n >= q)
            ranks = [i for i, x in enumerate(vs, 1) if abs(x - v) <= 1e-12 * max(1, abs(x))]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tol


def test_sql_elapsed_anomalies_match_numpy(spark):
    rows = distinct(rows_of("sf0.01", "sql_stat_deltas"),
                    ("db", "dbid", "inst_id", "con_id", "snap_id", "sql_id", "plan_hash_value"))
    pts = defaultdict(lambda: [0, 0])
    for r in rows:
        p = pts[(r["db"], r["dbid"], r["inst_id"], r["sql_id"], r["snap_id"])]
        p[0] += r["executions_delta"] or 0
        p[1] += r["elapsed_time_delta"] or 0
    series = defaultdict(list)
    for (db, dbid, inst, sid, snap), (ex, el) in pts.items():
        if ex > 0:
            series[(db, dbid, inst, sid)].append((snap, el / 1e6 / ex))
    want = {}
    for k, ps in series.items():
        if len(ps) < 10:
            continue
        m = statistics.median(v for _, v in ps)
        mad = statistics.median(abs(v - m) for _, v in ps)
        for snap, v in ps:
            if mad > 0 and v > m + 5 * 1.4826 * mad:
                want[(*k, snap)] = round((v - m) / (1.4826 * mad), 2)
    got = {(r.db, r.dbid, r.inst_id, r.sql_id, r.snap_id): r.score
           for r in batch.sql_elapsed_anomalies(spark, os.path.join(data_root(), "sf0.01")).collect()}
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) <= 0.011


def test_growth_forecast_matches_polyfit(spark):
    got = {(r.db, r.con_id, r.tablespace_name): r
           for r in batch.tablespace_growth_forecast(spark, os.path.join(data_root(), "sf0.01")).collect()}
    usage = batch.tablespace_usage(spark, os.path.join(data_root(), "sf0.01")).collect()
    series = defaultdict(list)
    for r in usage:
        series[(r.db, r.con_id, r.tablespace_name)].append(r)
    checked = 0
    for k, rs in series.items():
        if len(rs) < 2:
            assert k not in got
            continue
        import datetime as dt
        x = np.array([(r.captured_at - dt.datetime(2024, 3, 4)).total_seconds() / 86400 for r in rs])
        y = np.array([r.used_mb for r in rs])
        if np.ptp(x) > 0:
            slope = np.polyfit(x, y, 1)[0]
            assert abs(got[k].slope_mb_per_day - slope) <= 0.01 + 1e-3 * abs(slope)
            checked += 1
    assert checked > 0


def test_activity_global_equals_instance_sum(spark):
    root = os.path.join(data_root(), "sf0.01")
    from fleetlens.operators import workload as wl
    from fleetlens.sources.telemetry import Telemetry

    t = Telemetry(spark, root)
    act = wl.activity_requests(t.report_requests, t.container_states)
    per = defaultdict(int)
    for r in wl.activity_report(act, t.session_samples).collect():
        per[(r.request_id, r.event)] += r.samples
    glob = {(r.request_id, r.event): r.samples for r in wl.activity_report_global(act, t.session_samples).collect()}
    assert glob == dict(per) and glob


def test_workload_global_equals_instance_sum(spark):
    root = os.path.join(data_root(), "sf0.01")
    from pyspark.sql import functions as F

    from fleetlens.operators import workload as wl
    from fleetlens.sources.telemetry import Telemetry

    t = Telemetry(spark, root)
    win = wl.resolve_requests(t.report_requests, t.container_states, t.snapshots).withColumn("kind", F.lit("AWR"))
    win_g = win.withColumn("kind", F.lit("AWR_GLOBAL"))
    per = defaultdict(float)
    for r in wl.workload_report(win, t.sql_stat_deltas, top=10**6).collect():
        per[(r.request_id, r.sql_id)] += r.elapsed_sec
    glob = {(r.request_id, r.sql_id): r.elapsed_sec for r in wl.workload_report_global(win_g, t.sql_stat_deltas, top=10**6).collect()}
    assert set(glob) == set(per) and glob
    for k in glob:
        assert abs(glob[k] - per[k]) < 1e-6
