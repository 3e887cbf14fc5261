"""Hand-computed cases for the catalog, disk, recovery and plan operators.
All inputs are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.operators import availability as av
from fleetlens.operators import statements, storage
from tests.tables import make


def test_filesystem_alert_edges(spark):
    rows = [("D", "2024-03-05 00:00:00", "h", fs, mp, 100, p, 100 - p, p)
            for fs, mp, p in [("/dev/sda1", "/u01", 79), ("/dev/sdb1", "/u02", 80), ("tmpfs", "/dev/shm", 99)]]
    df = spark.createDataFrame(rows, "db string, captured_at string, host_name string, filesystem string, "
                                     "mount_point string, size_bytes long, used_bytes long, avail_bytes long, use_pct long")
    got = {r.mount_point: r.is_alert for r in storage.filesystem_usage(df).collect()}
    assert got == {"/u01": False, "/u02": True, "/dev/shm": False}


def test_diskgroup_zero_total(spark):
    df = spark.createDataFrame(
        [("D", "c", "DATA", 512, 4096, 4194304, "MOUNTED", "EXTERN", 1000, 250),
         ("D", "c", "FRA", 512, 4096, 4194304, "MOUNTED", "EXTERN", 0, 0)],
        "db string, captured_at string, name string, sector_size long, block_size long, allocation_unit_size long, "
        "state string, type string, total_mb long, free_mb long")
    got = {(r.name, r.is_total): (r.used_mb, r.pct_used) for r in storage.diskgroup_usage(df).collect()}
    assert got == {("DATA", False): (750, 75.0), ("FRA", False): (0, None), (None, True): (750, 75.0)}


def test_backup_piece_kinds(spark):
    jobs = make(spark, "backup_jobs", [dict(db="D", session_recid=1, session_stamp=9, input_type="DB INCR",
                                            status="COMPLETED", start_time="2024-03-05 00:00:00",
                                            collected_at="2024-03-06 00:00:00"),
                                       dict(db="D", session_recid=2, session_stamp=9, input_type="DB FULL",
                                            status="COMPLETED", start_time="2024-03-05 00:00:00",
                                            collected_at="2024-03-06 00:00:00")])
    cols = "db string, set_stamp long, set_count long, session_recid long, session_stamp long, backup_type string, " \
           "incremental_level long, controlfile_included string, pieces long"
    det = spark.createDataFrame([("D", 1, 1, 1, 9, "D", None, "NO", 2), ("D", 1, 2, 1, 9, "D", 0, "NO", 3),
                                 ("D", 1, 3, 1, 9, "I", 1, "NO", 4), ("D", 1, 4, 1, 9, "L", None, "NO", 5),
                                 ("D", 1, 5, 1, 9, "D", None, "NO", 100)], cols)
    sets = spark.createDataFrame([("D", 1, i, "NO" if i < 5 else "YES") for i in range(1, 6)],
                                 "db string, set_stamp long, set_count long, input_file_scan_only string")
    out = spark.createDataFrame([("D", 1, 9, 2), ("D", 1, 9, 1)], "db string, session_recid long, session_stamp long, inst_id long")
    got = {r.session_recid: r for r in av.backup_pieces(jobs, det, sets, out).collect()}
    assert (got[1].cf, got[1].df, got[1].i0, got[1].i1, got[1].l, got[1].inst_id) == (0, 2, 3, 4, 5, 1)
    assert got[2].cf is None and got[2].inst_id is None


def test_recovery_area_percent(spark):
    df = spark.createDataFrame([("D", "c", "a", 8 * 1048576, None), ("D", "c", "b", 8 * 1048576, 1048576)],
                               "db string, captured_at string, name string, space_limit long, space_used long")
    got = {r.name: (r.pct_used, r.used_mb, r.limit_mb) for r in av.recovery_area_usage(df).collect()}
    assert got == {"a": (0.0, 0.0, 8.0), "b": (13.0, 1.0, 8.0)}


def test_plan_lookup_cache_then_history(spark):
    cur = make(spark, "sql_cursors", [
        dict(db="D", captured_at="2024-03-05 10:00:00", inst_id=1, con_id=3, sql_id="q1", child_number=0,
             plan_hash_value=11, executions=1, elapsed_time_us=1),
        dict(db="D", captured_at="2024-03-05 09:00:00", inst_id=1, con_id=3, sql_id="q2", child_number=0,
             plan_hash_value=22, executions=1, elapsed_time_us=1),
    ])
    base = dict(db="D", dbid=1, inst_id=1, con_id=3, snap_id=1, executions_delta=1)
    hist = make(spark, "sql_stat_deltas", [dict(base, sql_id="q1", plan_hash_value=10),
                                           dict(base, sql_id="q2", plan_hash_value=21)])
    got = sorted((r.sql_id, r.plan_hash_value, r.plan_source)
                 for r in statements.plan_lookup(["q1", "q2", "q3"], cur, hist).collect())
    assert got == [("q1", 11, "cursor_cache"), ("q2", 21, "history")]
    assert statements.plan_lookup([], cur, hist).count() == 0


def test_optional_tables_are_used_when_present(spark, scratch_dir):
    import os
    import shutil

    from fleetlens import batch
    from tests.conftest import data_root

    root = os.path.join(scratch_dir, "t")
    os.makedirs(root)
    for name in ("instance_states", "report_requests", "container_states", "snapshots"):
        shutil.copy(os.path.join(data_root(), "sf0.01", f"{name}.parquet"), root)
    assert batch.flashback_status(spark, root).filter(F.col("retention_target").isNotNull()).count() == 0
    inst = spark.read.parquet(os.path.join(root, "instance_states.parquet")).select("db", "captured_at", "inst_id").limit(5)
    # Made-up flashback log rows for a few captures.
    inst.select("*", F.lit(1440).cast("long").alias("retention_target"),
                F.col("captured_at").alias("oldest_flashback_time"), F.lit(10).cast("long").alias("flashback_size"),
                F.lit(20).cast("long").alias("estimated_flashback_size")).write.parquet(os.path.join(root, "flashback_log.parquet"))
    assert batch.flashback_status(spark, root).filter(F.col("retention_target") == 1440).count() == 5


def test_plan_lookup_ignores_older_captures(spark):
    cur = make(spark, "sql_cursors", [
        dict(db="D", captured_at=at, inst_id=1, con_id=3, sql_id=q, child_number=0, plan_hash_value=5, executions=1, elapsed_time_us=1)
        for q, at in (("old", "2024-03-05 10:00:00"), ("new", "2024-03-05 11:00:00"))
    ])
    hist = make(spark, "sql_stat_deltas", [
        dict(db="D", dbid=1, inst_id=1, con_id=3, snap_id=1, sql_id="old", plan_hash_value=6, executions_delta=1, elapsed_time_delta=1)
    ])
    rows = statements.plan_lookup(["old"], cur, hist).collect()
    assert [(r.sql_id, r.plan_hash_value, r.plan_source) for r in rows] == [("old", 6, "history")]


def test_plan_regressions_with_large_sums(spark):
    rows = statements.plan_regressions(make(spark, "sql_stat_deltas", [
        dict(db="D", dbid=1, inst_id=1, con_id=3, snap_id=s, sql_id="q", plan_hash_value=s, executions_delta=10**10, elapsed_time_delta=s * 10**12)
        for s in (1, 2)
    ])).collect()
    assert [(r.best_plan, r.latest_plan, float(r.ratio)) for r in rows] == [(1, 2, 2.0)]
