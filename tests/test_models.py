"""Forecast and anomaly models on made-up series with known answers, and
small hand cases for undo usage and advisor task names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.operators import forecast, storage
from fleetlens.operators import workload as wl
from tests.tables import make, session


def test_forecast_recovers_season_and_trend(spark):
    start = dt.datetime(2024, 3, 4)
    season = [float(h % 6) for h in range(24)]
    rows = []
    for i in range(24 * 14):
        t = start + dt.timedelta(hours=i)
        rows.append(("D", t, season[t.hour] + 0.5 * i))
    pts = spark.createDataFrame(rows, "db string, hour timestamp_ntz, y double")
    out = forecast.forecast_series(pts, ["db"], days=2).collect()
    assert len(out) == 48
    for r in out:
        i = (r.hour - start).total_seconds() / 3600
        assert abs(r.forecast - (season[r.hour.hour] + 0.5 * i)) < 1e-6
        assert abs(r.trend_per_day - 12.0) < 1e-9


def test_redo_rate_spike_is_flagged(spark):
    start = dt.datetime(2024, 3, 4)
    rows, seq = [], 0
    for i in range(24 * 28):
        t = start + dt.timedelta(hours=i)
        n = 40 if i == 24 * 15 + 10 else 5
        for k in range(n):
            seq += 1
            ft = t + dt.timedelta(seconds=k)
            rows.append(dict(db="D", inst_id=1, thread_no=1, sequence_no=seq, first_time=str(ft), collected_at=str(ft)))
    out = forecast.redo_rate_anomalies(make(spark, "log_switches", rows)).collect()
    assert [(r.hour, r.switches, r.direction) for r in out] == [(start + dt.timedelta(hours=24 * 15 + 10), 40, "high")]


def test_undo_usage_held_and_free(spark):
    mb = 1048576
    files = make(spark, "storage_files", [
        dict(db="D", captured_at="2024-03-05 00:00:00", con_id=1, file_type="DATA", file_id=3, tablespace_name="UNDOTBS1",
             contents="UNDO", file_name="/u01/undo.dbf", status="AVAILABLE", autoextensible="NO", bytes=100 * mb,
             maxbytes=0, block_size=8192, free_bytes=30 * mb),
        dict(db="D", captured_at="2024-03-05 00:00:00", con_id=1, file_type="DATA", file_id=4, tablespace_name="USERS",
             contents="PERMANENT", file_name="/u01/users.dbf", status="AVAILABLE", autoextensible="NO", bytes=100 * mb,
             maxbytes=0, block_size=8192),
    ])
    out = [(r.tablespace_name, r.size_mb, r.held_mb, r.free_mb) for r in storage.undo_usage(files).collect()]
    assert out == [("UNDOTBS1", 100.0, 70.0, 30.0)]


def test_advisor_task_names(spark):
    snaps = make(spark, "snapshots", [
        dict(db="D", dbid=77, inst_id=1, snap_id=s, begin_interval_time=b, end_interval_time=e)
        for s, b, e in [(5, "2024-03-05 08:00:00", "2024-03-05 09:00:00"), (6, "2024-03-05 09:00:00", "2024-03-05 10:00:00")]])
    cons = make(spark, "container_states", [dict(db="D", captured_at="2024-03-05 00:00:00", inst_id=1, con_id=3, dbid=77,
                                                 name="PDB2", open_mode="READ WRITE")])
    reqs = make(spark, "report_requests", [
        dict(request_id=1, kind="ADDM", db="D", container="pdb2", instances="1,2", begin_time="2024-03-05 09:00:00",
             requested_by="x", requested_at="2024-03-06 00:00:00"),
        dict(request_id=2, kind="ADDM", db="D", container="pdb2", begin_time="2024-03-05 09:00:00",
             requested_by="x", requested_at="2024-03-06 00:00:00")])
    inst = make(spark, "instance_states", [])
    win = wl.resolve_requests(reqs, cons, snaps)
    got = sorted((r.request_id, r.inst_label, r.task_name) for r in wl.advisor_reports(win, inst).collect())
    assert got == [(1, "1", "ADDM:77_1_5"), (1, "2", "ADDM:77_2_5"), (2, "ALL_INST", "ADDM:77_5")]
    man = sorted(r.file_name for r in wl.report_manifest(win, wl.activity_requests(reqs, cons), inst)
                 .filter(F.col("request_id") == 2).collect())
    assert man == ["addm_PDB2_ALL_INST_20240305_0800_0900.txt"]
