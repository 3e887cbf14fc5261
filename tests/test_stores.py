"""Ingestion, history stores and the report document job."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from fleetlens.plans.report_batch import report_request_batch
from fleetlens.sources.history import HistoryStore
from fleetlens.sources.ingest import telemetry_ingest
from fleetlens.sources.schemas import TABLES
from fleetlens.sources.telemetry import Telemetry, load_telemetry
from tests.conftest import data_root
from tests.tables import make


def _write_json_batch(folder):
    """A made-up export batch in JSON lines: good rows, a repeat, a blank
    string, an unparsable number and a missing required value."""
    os.makedirs(os.path.join(folder, "job_runs"))
    rows = [
        dict(log_id="1", db="D", con_id="3", owner="APP", job_name="J", log_date="2024-03-05 10:00:00",
             status="FAILED", run_sec="12", error_no="6502", additional_info="ORA-06502: bad\nline 2",
             collected_at="2024-03-06 00:00:00"),
        dict(log_id="1", db="D", con_id="3", owner="APP", job_name="J", log_date="2024-03-05 10:00:00",
             status="FAILED", run_sec="12", error_no="6502", additional_info="ORA-06502: bad\nline 2",
             collected_at="2024-03-06 00:00:00"),
        dict(log_id="2", db="D", con_id="3", owner="APP", job_name="J", log_date="2024-03-05 11:00:00",
             status="SUCCEEDED", run_sec="x12", error_no="0", additional_info="   ",
             collected_at="2024-03-06 00:00:00"),
        dict(log_id="3", db="D", con_id="3", owner="  ", job_name="J", log_date="2024-03-05 12:00:00",
             status="SUCCEEDED", run_sec="5", error_no="0", collected_at="2024-03-06 00:00:00"),
        dict(log_id="4", db="D", con_id="3", owner="APP", job_name="K", log_date="2024-03-05 13:00:00",
             status="SUCCEEDED", run_sec="7", error_no="0", additional_info="  keep  ",
             collected_at="2024-03-06 00:00:00"),
    ]
    with open(os.path.join(folder, "job_runs", "part-0.json"), "w") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")


def test_ingest_quarantine_and_idempotence(spark, scratch_dir):
    batch = os.path.join(scratch_dir, "b1")
    store = os.path.join(scratch_dir, "store")
    _write_json_batch(batch)
    figures = telemetry_ingest(spark, batch, store, "b1", fmt="json", tables=["job_runs"]).collect()
    assert [tuple(r) for r in figures] == [("job_runs", 5, 2, 1, 2)]
    again = telemetry_ingest(spark, batch, store, "b1", fmt="json", tables=["job_runs"]).collect()
    assert again == figures
    kept = spark.read.parquet(os.path.join(store, "job_runs"))
    assert kept.count() == 2
    k = kept.filter(F.col("log_id") == 4).collect()[0]
    assert k.additional_info == "  keep  " and k.run_sec == 7
    bad = {r.reason for r in spark.read.parquet(os.path.join(store, "_quarantine", "job_runs")).collect()}
    assert bad == {"unparsable run_sec", "missing owner"}


def test_ingest_text_with_line_breaks(spark, scratch_dir):
    batch, store = os.path.join(scratch_dir, "b"), os.path.join(scratch_dir, "store")
    os.makedirs(os.path.join(batch, "job_runs"))
    names = TABLES["job_runs"].fieldNames()
    # A made-up export of two runs; the error text of one has two lines and quotes.
    one = dict(log_id="1", db="D", con_id="3", owner="APP", job_name="J", log_date="2024-03-05 10:00:00", status="FAILED", run_sec="12", error_no="6502",
               additional_info='"ORA-06502: ""bad"" | value\nat line 2"', collected_at="2024-03-06 00:00:00")
    two = dict(one, log_id="2", status="SUCCEEDED", error_no="0", additional_info="")
    with open(os.path.join(batch, "job_runs", "part-0.csv"), "w") as f:
        f.write("\n".join("|".join(r.get(n, "") for n in names) for r in (dict(zip(names, names)), one, two)) + "\n")
    figures = telemetry_ingest(spark, batch, store, "b", fmt="csv", tables=["job_runs"]).collect()
    assert [tuple(r) for r in figures] == [("job_runs", 2, 0, 0, 2)]
    kept = {r.log_id: r.additional_info for r in spark.read.parquet(os.path.join(store, "job_runs")).collect()}
    read = {r.log_id: r.additional_info for r in load_telemetry(spark, "job_runs", os.path.join(batch, "job_runs"), "csv").collect()}
    assert kept == read == {1: 'ORA-06502: "bad" | value\nat line 2', 2: None}


def test_ingest_columns_of_some_files(spark, scratch_dir):
    batch, store = os.path.join(scratch_dir, "b"), os.path.join(scratch_dir, "store")
    delta = dict(db="D", dbid=1, inst_id=1, con_id=3, sql_id="q", plan_hash_value=1, executions_delta=5)
    for snap, columns in ((1, ["buffer_gets_delta"]), (2, [])):
        make(spark, "sql_stat_deltas", [dict(delta, snap_id=snap)]).drop(*columns).write.mode("append").parquet(os.path.join(batch, "sql_stat_deltas"))
    make(spark, "sql_stat_deltas", [dict(delta, snap_id=3, buffer_gets_delta=8)]).write.mode("append").parquet(os.path.join(batch, "sql_stat_deltas"))
    snapshot = dict(db="D", dbid=1, begin_interval_time="2024-03-05 23:00:00", end_interval_time="2024-03-06 00:00:00")
    make(spark, "snapshots", [dict(snapshot, inst_id=i, snap_id=s) for i in (1, 2) for s in (1, 3)]).write.parquet(os.path.join(batch, "snapshots"))
    telemetry_ingest(spark, batch, store, "b", tables=["sql_stat_deltas"])
    kept = spark.read.parquet(os.path.join(store, "sql_stat_deltas")).collect()
    assert sorted((r.snap_id, str(r.day), r.buffer_gets_delta or 0) for r in kept) == [(1, "2024-03-05", 0), (2, "None", 0), (3, "2024-03-05", 8)]


def test_ingest_to_local_folder_writes_one_file_a_day(spark, scratch_dir):
    """Names with special characters and rows without a day are kept, and a
    second run of the batch replaces its files."""
    batch, store = os.path.join(scratch_dir, "b"), os.path.join(scratch_dir, "store")
    delta = dict(dbid=1, inst_id=1, con_id=3, sql_id="q", plan_hash_value=1)
    dbs = ["D", "a/b=c: 100% {é}"]
    make(spark, "sql_stat_deltas", [dict(delta, db=d, snap_id=s) for d in dbs for s in (1, 2, 2, 3)]).write.parquet(os.path.join(batch, "sql_stat_deltas"))
    snapshot = dict(dbid=1, inst_id=1, begin_interval_time="2024-03-05 23:00:00", end_interval_time="2024-03-06 00:00:00")
    make(spark, "snapshots", [dict(snapshot, db=d, snap_id=s) for d in dbs for s in (1, 2)]).write.parquet(os.path.join(batch, "snapshots"))
    for _ in range(2):
        figures = telemetry_ingest(spark, batch, f"file:{store}", "x:1", tables=["sql_stat_deltas"]).collect()
        assert [tuple(r) for r in figures] == [("sql_stat_deltas", 8, 0, 2, 6)]
        kept = spark.read.parquet(os.path.join(store, "sql_stat_deltas"))
        assert {f.name: f.dataType for f in kept.schema if f.name in TABLES["sql_stat_deltas"].names} == {f.name: f.dataType for f in TABLES["sql_stat_deltas"]}
        rows = sorted((r.db, r.snap_id, str(r.day), r.batch_id) for r in kept.collect())
        assert rows == sorted((d, s, day, "x:1") for d in dbs for s, day in ((1, "2024-03-05"), (2, "2024-03-05"), (3, "None")))
        assert [files for _, _, files in os.walk(store) if files] == [["part-0.parquet"]] * 4


def test_ingest_given_tables(spark, scratch_dir):
    root = os.path.join(data_root(), "odd")
    figures = {r.table_name: r for r in telemetry_ingest(spark, root, scratch_dir, "odd").collect()}
    assert len(figures) == 12
    assert figures["session_samples"].rows_duplicate > 0
    for r in figures.values():
        assert r.rows_written == r.rows_read - r.rows_quarantined - r.rows_duplicate
    assert spark.read.parquet(os.path.join(scratch_dir, "log_switches")).count() == figures["log_switches"].rows_written


def _log(seq, applied, collected, archived="YES"):
    return dict(db="D", dest_id=2, thread_no=1, sequence_no=seq, name=f"arch_{seq}", applied=applied,
                archived=archived, completion_time="2024-03-05 10:00:00", collected_at=collected)


def test_history_store_order_independent(spark, scratch_dir):
    b1 = make(spark, "archived_logs", [_log(1, "NO", "2024-03-05 11:00:00"), _log(2, "NO", "2024-03-05 11:00:00")])
    b2 = make(spark, "archived_logs", [_log(1, "YES", "2024-03-06 11:00:00"), _log(2, "YES", "2024-03-05 11:00:00")])
    one = HistoryStore(os.path.join(scratch_dir, "one"), "archived_logs")
    two = HistoryStore(os.path.join(scratch_dir, "two"), "archived_logs")
    one.merge(b1, "1"), one.merge(b2, "2")
    two.merge(b2, "2"), two.merge(b1, "1"), two.merge(b1, "1")
    a = sorted(tuple(r) for r in one.current(spark).collect())
    b = sorted(tuple(r) for r in two.current(spark).collect())
    assert a == b
    assert [(r[3], r[5]) for r in a] == [(1, "YES"), (2, "YES")]


def test_history_upsert_matches_newest_copy(spark, scratch_dir):
    import pyarrow.parquet as pq

    root = os.path.join(data_root(), "odd")
    store = HistoryStore(os.path.join(scratch_dir, "h"), "archived_logs")
    logs = Telemetry(spark, root).archived_logs
    store.merge(logs)
    store.merge(logs)
    got = {(r.db, r.dest_id, r.thread_no, r.sequence_no): tuple(r) for r in store.current(spark).collect()}
    want = {}
    for r in pq.read_table(os.path.join(root, "archived_logs.parquet")).to_pylist():
        k = (r["db"], r["dest_id"], r["thread_no"], r["sequence_no"])
        rank = (r["collected_at"], r["applied"] == "YES", r["archived"] == "YES")
        if k not in want or rank > want[k][0]:
            want[k] = (rank, r)
    assert set(got) == set(want)
    for k, (_, r) in want.items():
        assert got[k][4:7] == (r["name"], r["applied"], r["archived"])


def test_report_documents_written_once_per_entry(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    t = Telemetry(spark, root)
    out_dir = os.path.join(scratch_dir, "docs")
    args = (t.report_requests, t.container_states, t.snapshots, t.sql_stat_deltas, t.session_samples,
            t.instance_states, out_dir)
    res = {r.request_id: r for r in report_request_batch(*args).collect()}
    files = []
    for d, _, fs in os.walk(out_dir):
        files += [os.path.join(d, f) for f in fs if "_outcome" not in d]
    assert sum(r.documents for r in res.values()) == len(files) > 0
    assert all(r.documents == 0 for r in res.values() if r.status != "ok")
    kinds = {os.path.relpath(f, out_dir).split(os.sep)[0] for f in files}
    assert kinds <= {"AWR", "AWR_GLOBAL", "AWR_DIFF", "AWR_DIFF_GLOBAL", "SQLRPT", "ASH", "ADDM"}
    html = [f for f in files if f.endswith(".html")]
    assert html and all(open(f).read().startswith("<html>") for f in html)
    import re

    tags = re.compile(r"</?(html|head|title|body|h1|table|tr|th|td)>")
    for f in html:
        text = tags.sub("", open(f).read())
        assert "<" not in text and ">" not in text
    txt = [f for f in files if f.endswith(".txt")]
    assert txt and all(" | " in open(f).read() for f in txt if os.sep + "ADDM" + os.sep not in f)
    again = {r.request_id: r for r in report_request_batch(*args).collect()}
    assert again == res
    files2 = []
    for d, _, fs in os.walk(out_dir):
        files2 += [os.path.join(d, f) for f in fs if "_outcome" not in d]
    assert sorted(files2) == sorted(files)


def test_load_telemetry_blanks_and_history_copies(spark, scratch_dir):
    from fleetlens.sources.telemetry import load_telemetry

    path = os.path.join(scratch_dir, "logs.psv")
    # Made-up pipe-separated export with a blank name and a log exported twice.
    with open(path, "w") as f:
        f.write("db|dest_id|thread_no|sequence_no|name|applied|archived|completion_time|collected_at\n")
        f.write("D|2|1|5| |NO|YES|2024-03-05 10:00:00|2024-03-05 11:00:00\n")
        f.write("D|2|1|5|arch_5|YES|YES|2024-03-05 10:00:00|2024-03-06 11:00:00\n")
        f.write("D|2|1|6|arch_6|NO|YES|2024-03-05 10:30:00|2024-03-05 11:00:00\n")
    rows = {r.sequence_no: r for r in load_telemetry(spark, "archived_logs", path, "csv").collect()}
    assert rows[5].applied == "YES" and rows[5].name == "arch_5" and len(rows) == 2
    first = load_telemetry(spark, "archived_logs", path, "csv").filter("sequence_no = 6").collect()[0]
    assert first.name == "arch_6"


def test_two_exports_on_one_day_both_stay(spark, scratch_dir):
    def export(sequence: int, hour: int):
        return make(spark, "archived_logs", [
            dict(db="D", dest_id=1, thread_no=1, sequence_no=sequence, applied="NO", archived="YES", collected_at=f"2024-03-05 {hour:02}:00:00")
        ])

    store = HistoryStore(os.path.join(scratch_dir, "store"), "archived_logs")
    for sequence, hour in ((1, 1), (2, 13), (1, 1)):
        store.merge(export(sequence, hour))
    assert sorted(r.sequence_no for r in store.current(spark).collect()) == [1, 2]


def test_store_read_by_path_and_uri_is_like_the_export(spark, sf001, scratch_dir):
    from fleetlens import batch

    store = os.path.join(scratch_dir, "stores")
    rows = spark.read.parquet(os.path.join(sf001, "job_runs.parquet"))
    for b in ("a", "b"):
        rows.withColumn("day", F.to_date("log_date")).write.partitionBy("day").parquet(f"{store}/job_runs/batch_id={b}")
    want = sorted(map(str, batch.failed_job_runs(spark, sf001).collect()))
    for root in (store, f"file://{store}", f"file://{sf001}"):
        assert sorted(map(str, batch.failed_job_runs(spark, root).collect())) == want
