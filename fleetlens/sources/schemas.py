"""Declared schemas of the collected telemetry tables.

Nothing is inferred: every reader applies these types, so a column that a
collector exports with another type fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
L = LongType()
T = TimestampNTZType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SESSION_SAMPLES = _schema(
    ("db", S), ("captured_at", T), ("inst_id", L), ("con_id", L), ("sid", L),
    ("serial_no", L), ("saddr", S), ("paddr", S), ("spid", S), ("username", S),
    ("osuser", S), ("machine", S), ("program", S), ("module", S), ("status", S),
    ("command", L), ("sql_id", S), ("sql_child_number", L), ("event", S),
    ("wait_class", S), ("seconds_in_wait", L), ("wait_time", L),
    ("last_call_et", L), ("logon_time", T), ("blocking_session", L),
    ("blocking_instance", L), ("cpu_used_centis", L), ("txn_undo_records", L),
    ("txn_undo_blocks", L), ("temp_tablespace", S), ("temp_blocks", L),
    ("qc_sid", L), ("qc_inst_id", L), ("server_set", L), ("req_degree", L),
    ("degree", L),
)

SQL_CURSORS = _schema(
    ("db", S), ("captured_at", T), ("inst_id", L), ("con_id", L), ("sql_id", S),
    ("child_number", L), ("plan_hash_value", L), ("executions", L),
    ("elapsed_time_us", L), ("cpu_time_us", L), ("buffer_gets", L),
    ("rows_processed", L), ("parsing_schema", S), ("sql_fulltext", S),
)

INSTANCE_STATES = _schema(
    ("db", S), ("captured_at", T), ("inst_id", L), ("instance_name", S),
    ("host_name", S), ("startup_time", T), ("logins", S), ("status", S),
    ("thread_no", L), ("db_name", S), ("open_mode", S), ("log_mode", S),
    ("database_role", S), ("controlfile_type", S), ("flashback_on", S),
)

CONTAINER_STATES = _schema(
    ("db", S), ("captured_at", T), ("inst_id", L), ("con_id", L), ("dbid", L),
    ("name", S), ("open_mode", S), ("restricted", S), ("open_time", T),
)

STORAGE_FILES = _schema(
    ("db", S), ("captured_at", T), ("con_id", L), ("file_type", S),
    ("file_id", L), ("tablespace_name", S), ("contents", S),
    ("extent_management", S), ("file_name", S), ("status", S),
    ("autoextensible", S), ("bytes", L), ("maxbytes", L), ("block_size", L),
    ("free_bytes", L),
)

SNAPSHOTS = _schema(
    ("db", S), ("dbid", L), ("inst_id", L), ("snap_id", L),
    ("begin_interval_time", T), ("end_interval_time", T),
)

SQL_STAT_DELTAS = _schema(
    ("db", S), ("dbid", L), ("inst_id", L), ("con_id", L), ("snap_id", L),
    ("sql_id", S), ("plan_hash_value", L), ("executions_delta", L),
    ("rows_processed_delta", L), ("elapsed_time_delta", L),
    ("cpu_time_delta", L), ("buffer_gets_delta", L),
)

LOG_SWITCHES = _schema(
    ("db", S), ("inst_id", L), ("thread_no", L), ("sequence_no", L),
    ("first_time", T), ("collected_at", T),
)

ARCHIVED_LOGS = _schema(
    ("db", S), ("dest_id", L), ("thread_no", L), ("sequence_no", L),
    ("name", S), ("applied", S), ("archived", S), ("completion_time", T),
    ("collected_at", T),
)

BACKUP_JOBS = _schema(
    ("db", S), ("session_recid", L), ("session_stamp", L), ("input_type", S),
    ("status", S), ("start_time", T), ("end_time", T),
    ("time_taken_display", S), ("output_bytes", L), ("elapsed_seconds", L),
    ("collected_at", T),
)

JOB_RUNS = _schema(
    ("log_id", L), ("db", S), ("con_id", L), ("owner", S), ("job_name", S),
    ("log_date", T), ("status", S), ("actual_start_date", T), ("run_sec", L),
    ("error_no", L), ("additional_info", S), ("collected_at", T),
)

REPORT_REQUESTS = _schema(
    ("request_id", L), ("kind", S), ("db", S), ("container", S),
    ("instances", S), ("begin_time", T), ("n_snaps", L), ("begin_time_b", T),
    ("instances_b", S), ("end_time", T), ("sql_id", S), ("fmt", S),
    ("requested_by", S), ("requested_at", T),
)

# Optional collected views: reports use them when a collector provides them.
FLASHBACK_LOG = _schema(
    ("db", S), ("captured_at", T), ("inst_id", L), ("retention_target", L),
    ("oldest_flashback_time", T), ("flashback_size", L), ("estimated_flashback_size", L),
)

ADVISOR_TASKS = _schema(("db", S), ("task_name", S), ("report_text", S))

PLAN_LINES = _schema(
    ("db", S), ("con_id", L), ("sql_id", S), ("plan_hash_value", L), ("line_no", L), ("line", S),
)

# Which captures of which collected view took place, whatever rows they gave.
CAPTURES = _schema(("view", S), ("db", S), ("captured_at", T))

OPTIONAL_TABLES: dict[str, StructType] = {
    "flashback_log": FLASHBACK_LOG,
    "advisor_tasks": ADVISOR_TASKS,
    "cursor_plans": PLAN_LINES,
    "history_plans": PLAN_LINES,
    "captures": CAPTURES,
}

TABLES: dict[str, StructType] = {
    "session_samples": SESSION_SAMPLES,
    "sql_cursors": SQL_CURSORS,
    "instance_states": INSTANCE_STATES,
    "container_states": CONTAINER_STATES,
    "storage_files": STORAGE_FILES,
    "snapshots": SNAPSHOTS,
    "sql_stat_deltas": SQL_STAT_DELTAS,
    "log_switches": LOG_SWITCHES,
    "archived_logs": ARCHIVED_LOGS,
    "backup_jobs": BACKUP_JOBS,
    "job_runs": JOB_RUNS,
    "report_requests": REPORT_REQUESTS,
}

# Columns a collector promises never to leave empty, per table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "session_samples": ("captured_at", "con_id", "db", "event", "inst_id",
                        "logon_time", "paddr", "saddr", "serial_no", "sid",
                        "status"),
    "sql_cursors": ("captured_at", "child_number", "con_id", "db",
                    "elapsed_time_us", "executions", "inst_id",
                    "plan_hash_value", "sql_id"),
    "instance_states": ("captured_at", "database_role", "db", "db_name",
                        "host_name", "inst_id", "instance_name",
                        "startup_time", "status", "thread_no"),
    "container_states": ("captured_at", "con_id", "db", "dbid", "inst_id",
                         "name", "open_mode"),
    "storage_files": ("autoextensible", "block_size", "bytes", "captured_at",
                      "con_id", "contents", "db", "file_id", "file_name",
                      "file_type", "maxbytes", "status", "tablespace_name"),
    "snapshots": ("begin_interval_time", "db", "dbid", "end_interval_time",
                  "inst_id", "snap_id"),
    "sql_stat_deltas": ("con_id", "db", "dbid", "inst_id", "plan_hash_value",
                        "snap_id", "sql_id"),
    "log_switches": ("collected_at", "db", "first_time", "inst_id",
                     "sequence_no", "thread_no"),
    "archived_logs": ("applied", "archived", "collected_at", "db", "dest_id",
                      "sequence_no", "thread_no"),
    "backup_jobs": ("collected_at", "db", "input_type", "session_recid",
                    "session_stamp", "start_time", "status"),
    "job_runs": ("collected_at", "con_id", "db", "job_name", "log_date",
                 "log_id", "owner", "status"),
    "report_requests": ("begin_time", "container", "db", "kind", "request_id",
                        "requested_at", "requested_by"),
}

# Row identity of each table: rows equal on these columns are copies of one
# another, so deduplicating on them is the same as deduplicating whole rows
# while shuffling far fewer bytes.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "session_samples": ("db", "captured_at", "inst_id", "sid"),
    "sql_cursors": ("db", "captured_at", "inst_id", "con_id", "sql_id",
                    "child_number"),
    "instance_states": ("db", "captured_at", "inst_id"),
    "container_states": ("db", "captured_at", "inst_id", "con_id"),
    "storage_files": ("db", "captured_at", "con_id", "file_type", "file_id"),
    "snapshots": ("db", "dbid", "inst_id", "snap_id"),
    "sql_stat_deltas": ("db", "dbid", "inst_id", "con_id", "snap_id", "sql_id",
                        "plan_hash_value"),
    "log_switches": ("db", "inst_id", "thread_no", "sequence_no",
                     "collected_at"),
    "archived_logs": ("db", "dest_id", "thread_no", "sequence_no",
                      "collected_at"),
    "backup_jobs": ("db", "session_recid", "session_stamp", "collected_at"),
    "job_runs": ("log_id", "collected_at"),
    "report_requests": ("request_id",),
}

# Natural keys of the append-only history stores: one current row per key.
HISTORY_KEYS: dict[str, tuple[str, ...]] = {
    "archived_logs": ("db", "dest_id", "thread_no", "sequence_no"),
    "log_switches": ("db", "inst_id", "thread_no", "sequence_no"),
    "backup_jobs": ("db", "session_recid", "session_stamp"),
    "job_runs": ("log_id",),
    "snapshots": ("db", "dbid", "inst_id", "snap_id"),
    "sql_stat_deltas": ("db", "dbid", "inst_id", "con_id", "snap_id", "sql_id",
                        "plan_hash_value"),
}

# Column that stores partition on: capture time for state tables, the event
# time for history tables.
PARTITION_TIME: dict[str, str] = {
    "session_samples": "captured_at",
    "sql_cursors": "captured_at",
    "instance_states": "captured_at",
    "container_states": "captured_at",
    "storage_files": "captured_at",
    "snapshots": "begin_interval_time",
    "sql_stat_deltas": "snap_id",
    "log_switches": "first_time",
    "archived_logs": "collected_at",
    "backup_jobs": "start_time",
    "job_runs": "log_date",
    "report_requests": "requested_at",
}
